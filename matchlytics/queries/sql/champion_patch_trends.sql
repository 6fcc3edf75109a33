WITH shares AS (
    SELECT patch, championId, count(*) AS games,
           count(*) / sum(count(*)) OVER (PARTITION BY patch) AS pick_share, avg(win::DOUBLE) AS win_rate
    FROM {{_patched_games}}
    GROUP BY patch, championId
)
SELECT *, lag(patch) OVER w AS previous_patch, lag(pick_share) OVER w AS previous_pick_share,
       lag(win_rate) OVER w AS previous_win_rate
FROM shares
WHERE championId IS NOT NULL
WINDOW w AS (PARTITION BY championId
             ORDER BY split_part(patch, '.', 1)::INT, split_part(patch, '.', 2)::INT, patch)
