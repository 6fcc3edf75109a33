SELECT puuid, count(*) AS polls,
       count(*) FILTER (wait IS NOT NULL AND len(ids) = 5 AND NOT list_has_any(ids, earlier_ids)) AS gaps,
       max(wait) // 1000000 AS longest_wait_seconds
FROM (
    SELECT *, lag(ids) OVER w AS earlier_ids, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) AS wait
    FROM {{_polls}}
    WINDOW w AS (PARTITION BY puuid ORDER BY fetched_at, response_id)
)
GROUP BY puuid
