WITH games AS (SELECT *, 'all' AS patch FROM {{cohort_matches}})
SELECT * EXCLUDE (patch, "rank") FROM {{_champion_scores}}
