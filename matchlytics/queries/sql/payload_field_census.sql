WITH objects AS (
    SELECT fetched_at, unnest(['participant', 'challenges']) AS "level", unnest([p, p -> 'challenges']) AS o
    FROM (SELECT fetched_at, unnest(players) AS p FROM {{_match_documents}})
)
SELECT "level", e."key" AS field, count(*) AS occurrences, count(*) FILTER (e."type" = 'NULL') AS null_values,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       e."key" IN (SELECT column_name FROM (DESCRIBE match_by_summoners)) AS is_stored
FROM objects, json_each(o) e
WHERE json_type(o) = 'OBJECT'
GROUP BY "level", e."key"
