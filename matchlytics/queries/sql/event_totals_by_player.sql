WITH games AS (SELECT *, puuid AS subject FROM {{cohort_matches}})
SELECT * RENAME (subject AS puuid) FROM {{_event_totals}}
