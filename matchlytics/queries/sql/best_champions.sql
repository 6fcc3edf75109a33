WITH games AS (SELECT *, 'all' AS patch FROM {{cohort_matches}})
SELECT * FROM {{_top_five}}
