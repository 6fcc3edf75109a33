WITH marked AS (
    SELECT *, summonerName IS DISTINCT FROM lag(summonerName) OVER (PARTITION BY summonerId ORDER BY regDate)
              AS renamed
    FROM summoners
    WHERE summonerName IS NOT NULL
)
SELECT summonerId, "version", summonerName, min(regDate) AS valid_from,
       lead(min(regDate)) OVER (PARTITION BY summonerId ORDER BY "version") AS valid_to, count(*) AS snapshots
FROM (SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY summonerId ORDER BY regDate)::INT AS "version"
      FROM marked)
GROUP BY summonerId, "version", summonerName
