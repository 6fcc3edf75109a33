WITH games AS (SELECT *, championId AS subject FROM {{cohort_matches}})
SELECT * RENAME (subject AS championId) FROM {{_event_totals}}
