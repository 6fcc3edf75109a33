SELECT feed, make_timestamptz(epoch_us(fetched_at) // 3600000000 * 3600000000) AS window_start,
       count(*) FILTER (route = 'accept') AS accepted, count(*) FILTER (route = 'retry') AS throttled,
       count(*) FILTER (route = 'error') AS failed, avg((route = 'retry')::DOUBLE) AS throttled_share
FROM {{route_responses}}
GROUP BY ALL
