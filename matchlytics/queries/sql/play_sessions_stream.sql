WITH marked AS (
    SELECT *, gameStartTimestamp - lag(gameStartTimestamp) OVER (PARTITION BY puuid ORDER BY gameStartTimestamp)
              > 3600000 AS opens
    FROM {{_appearances}}
    WHERE gameStartTimestamp IS NOT NULL
)
SELECT puuid, make_timestamptz(min(gameStartTimestamp) * 1000) AS first_start,
       make_timestamptz(max(gameStartTimestamp) * 1000) AS last_start, count(*) AS matches
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY puuid ORDER BY gameStartTimestamp) AS n FROM marked)
GROUP BY puuid, n
