SELECT puuid, response_id, fetched_at, unnest(ids) AS matchId
FROM {{_polls}}
WHERE puuid IN (SELECT puuid FROM {{latest_cohort}})
