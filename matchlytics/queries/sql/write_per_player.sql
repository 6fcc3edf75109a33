WITH new_cohort AS (SELECT puuid FROM {{upsert_profiles}} ORDER BY regDate DESC NULLS FIRST, puuid LIMIT 300)
SELECT puuid, count(*) AS row_count, puuid IN (FROM new_cohort) AS in_cohort
FROM match_by_summoners
WHERE puuid IN (SELECT puuid FROM {{latest_cohort}} UNION FROM new_cohort)
GROUP BY puuid
