-- The documents that the match job stores for a relation called cohort.
SELECT *
FROM {{_judged_matches}} ANTI JOIN match_result USING (matchId)
WHERE reason IS NULL AND request_key IN (
    SELECT unnest(ids) FROM {{_polls}} SEMI JOIN cohort USING (puuid) EXCEPT SELECT matchId FROM match_result
)
QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY fetched_at, response_id) = 1
