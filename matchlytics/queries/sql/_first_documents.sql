SELECT * FROM {{_judged_matches}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY fetched_at, response_id) = 1
