SELECT (3 - grouping(platformId) - grouping(queueId) - grouping("day"))::INT AS "level", platformId, queueId,
       "day", count(*) AS matches, avg(gameDuration) AS mean_duration, max(gameDuration) AS max_duration
FROM (SELECT *, make_timestamp(gameStartTimestamp * 1000)::DATE AS "day" FROM match_result)
GROUP BY ROLLUP (platformId, queueId, "day")
