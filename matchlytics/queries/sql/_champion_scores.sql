-- Scores and ranks per patch and position over a relation called games.
WITH scaled AS (
    SELECT *,
           (kda - min(kda) OVER w) / nullif(max(kda) OVER w - min(kda) OVER w, 0) AS scaled_kda,
           (win - min(win) OVER w) / nullif(max(win) OVER w - min(win) OVER w, 0) AS scaled_win,
           (ban_rate - min(ban_rate) OVER w) / nullif(max(ban_rate) OVER w - min(ban_rate) OVER w, 0)
               AS scaled_ban,
           (pick_rate - min(pick_rate) OVER w) / nullif(max(pick_rate) OVER w - min(pick_rate) OVER w, 0)
               AS scaled_pick
    FROM {{_champion_rates}}
    WHERE "count" >= 30
    WINDOW w AS (PARTITION BY patch, teamPosition)
)
SELECT *, row_number() OVER (PARTITION BY patch, teamPosition ORDER BY result DESC NULLS LAST, championId)::INT
       AS "rank"
FROM (SELECT *, 4 * scaled_win + scaled_ban + 4 * scaled_pick + scaled_kda AS result FROM scaled)
