WITH seen AS {{_appearances}},
with_cohort AS (SELECT matchId FROM seen WHERE puuid IN (SELECT puuid FROM {{latest_cohort}}))
SELECT puuid, count(*) AS matches, count(*) FILTER (matchId IN (FROM with_cohort)) AS cohort_matches,
       max(gameStartTimestamp) AS last_start
FROM seen
WHERE puuid NOT IN (SELECT puuid FROM summoners_puuid)
GROUP BY puuid
