WITH open AS (
    SELECT *, first_value(status) OVER newest_first AS last_status
    FROM {{_responses}}
    WINDOW newest_first AS (PARTITION BY feed, request_key ORDER BY fetched_at DESC, response_id DESC)
    QUALIFY count(*) FILTER (status = 200) OVER newest_first = 0
)
SELECT feed, request_key, count(*) AS attempts, min(fetched_at) AS waiting_since, last_status,
       if(last_status = 429, 'retry', 'error') AS route
FROM open
GROUP BY feed, request_key, last_status
