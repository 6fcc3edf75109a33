WITH cohort AS {{latest_cohort}},
documents AS {{_requested_documents}},
games AS (SELECT *, 'all' AS patch FROM {{_refreshed_participants}} SEMI JOIN cohort USING (puuid))
SELECT * FROM {{_top_five}}
