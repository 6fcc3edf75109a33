SELECT feed, response_id, request_key, status, fetched_at,
       CASE status WHEN 200 THEN 'accept' WHEN 429 THEN 'retry' ELSE 'error' END AS route,
       CASE status WHEN 429 THEN make_timestamptz(epoch_us(fetched_at) + 10000000) END AS retry_at
FROM {{_responses}}
