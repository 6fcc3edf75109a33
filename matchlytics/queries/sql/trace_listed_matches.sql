WITH listed AS (
    SELECT matchId, count(*) AS polls, min(fetched_at) AS first_listed
    FROM (SELECT unnest(ids) AS matchId, fetched_at FROM {{_polls}})
    GROUP BY matchId
), attempted AS (
    SELECT request_key AS matchId, count(DISTINCT response_id) AS attempts,
           last(status ORDER BY fetched_at, response_id) AS last_status
    FROM match_responses
    GROUP BY request_key
), fetched AS (
    SELECT request_key AS matchId, min(fetched_at) AS first_valid
    FROM {{_judged_matches}}
    WHERE reason IS NULL
    GROUP BY request_key
)
SELECT matchId, polls, first_listed, coalesce(attempts, 0) AS attempts, first_valid, CASE
    WHEN matchId IN (SELECT matchId FROM match_result) THEN 'stored'
    WHEN first_valid IS NOT NULL THEN 'fetched'
    WHEN attempts IS NULL THEN 'unrequested'
    WHEN last_status = 200 THEN 'invalid'
    WHEN last_status = 429 THEN 'throttled'
    ELSE 'failed'
    END AS fate
FROM listed LEFT JOIN attempted USING (matchId) LEFT JOIN fetched USING (matchId)
