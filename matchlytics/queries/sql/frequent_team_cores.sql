WITH RECURSIVE line_ups AS (
    SELECT list(DISTINCT championId) FILTER (championId IS NOT NULL) AS ids, coalesce(bool_or(win), false) AS won
    FROM match_by_summoners
    WHERE teamId IS NOT NULL
    GROUP BY matchId, teamId
), subsets AS (
    SELECT ids, won, [id] AS core FROM line_ups, unnest(ids) AS member(id)
    UNION ALL
    SELECT ids, won, list_append(core, id) FROM subsets, unnest(ids) AS member(id)
    WHERE id > core[-1] AND len(core) < 5
)
SELECT array_to_string(core, ',') AS champions, len(core)::INT AS size, count(*) AS teams,
       count(*) FILTER (won) AS wins, avg(won::DOUBLE) AS win_rate
FROM subsets
WHERE len(core) >= 2
GROUP BY core
HAVING count(*) * 500 >= (SELECT count(*) FROM line_ups)
