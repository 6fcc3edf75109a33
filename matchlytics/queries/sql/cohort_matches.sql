SELECT * FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM {{latest_cohort}})
