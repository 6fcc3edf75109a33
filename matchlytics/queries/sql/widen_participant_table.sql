WITH documents AS (FROM {{_first_documents}} ANTI JOIN match_result USING (matchId)),
old_columns AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM (FROM match_by_summoners UNION ALL FROM {{ingest_match_participants}}))
    ON COLUMNS(*) INTO NAME column_name VALUE filled
), objects AS (
    SELECT matchId, puuid, unnest([1, 2]) AS priority, unnest([p -> 'challenges', p]) AS o
    FROM {{_seats}} ANTI JOIN match_by_summoners USING (matchId, puuid)
), new_values AS (
    SELECT e."key" AS column_name, e."type" <> 'NULL' AS is_filled,
           if(e."type" IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(e."value" AS DOUBLE), NULL) AS amount
    FROM objects, json_each(o) e
    WHERE e."key" NOT IN (SELECT column_name FROM old_columns) AND (priority = 1 OR e."key" <> 'challenges')
    QUALIFY row_number() OVER (PARTITION BY matchId, puuid, e."key" ORDER BY e."type" = 'NULL', priority) = 1
)
SELECT column_name, false AS added, filled, NULL::DOUBLE AS total FROM old_columns
UNION ALL
SELECT column_name, true, count(*) FILTER (is_filled),
       if(count(amount) = count(*) FILTER (is_filled), sum(amount), NULL)
FROM new_values
GROUP BY column_name
