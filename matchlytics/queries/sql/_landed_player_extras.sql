-- The undeclared values of the rows that a relation called documents adds to the participant table.
WITH objects AS (
    SELECT matchId, puuid, unnest([1, 2]) AS priority, unnest([p -> 'challenges', p]) AS o
    FROM {{_seats}} ANTI JOIN match_by_summoners USING (matchId, puuid)
), extras AS (
    SELECT matchId, puuid, e."key" AS field, e."value" AS v
    FROM objects, json_each(o) e
    WHERE e."key" NOT IN (SELECT column_name FROM (DESCRIBE match_by_summoners))
      AND (priority = 1 OR e."key" <> 'challenges')
    QUALIFY row_number() OVER (PARTITION BY matchId, puuid, e."key" ORDER BY e."type" = 'NULL', priority) = 1
)
SELECT * FROM {{_described_values}}
