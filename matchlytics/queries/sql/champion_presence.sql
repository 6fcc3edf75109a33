WITH mentions AS (
    SELECT matchId, championId, true AS is_pick FROM match_by_summoners
    UNION ALL
    SELECT matchId, bansChampionId, false FROM match_by_summoners
)
SELECT championId,
       (SELECT championName FROM match_by_summoners p
        WHERE p.championId = m.championId AND championName IS NOT NULL
        GROUP BY championName ORDER BY count(*) DESC, championName LIMIT 1) AS championName,
       count(DISTINCT matchId) FILTER (is_pick) AS picked,
       count(DISTINCT matchId) FILTER (NOT is_pick) AS banned,
       count(DISTINCT matchId) / (SELECT count(DISTINCT matchId) FROM match_by_summoners) AS presence
FROM mentions m
WHERE championId <> -1
GROUP BY championId
