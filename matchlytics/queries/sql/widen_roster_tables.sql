WITH added_entries AS (
    SELECT summonerId, regDate, response_id, place
    FROM {{read_ladder}} ANTI JOIN summoners USING (summonerId, regDate)
    QUALIFY row_number() OVER (PARTITION BY summonerId, regDate ORDER BY response_id, place) = 1
), entries AS (
    SELECT response_id, unnest(items) AS o, generate_subscripts(items, 1) - 1 AS place
    FROM (SELECT DISTINCT response_id, TRY_CAST(body AS JSON) -> '$.entries[*]' AS items FROM ladder_responses)
), new_players AS (
    SELECT puuid, max(regDate) AS refreshed, first(response_id ORDER BY regDate, response_id) AS response_id
    FROM {{_landed_profiles}} ANTI JOIN summoners_puuid USING (puuid)
    GROUP BY puuid
), objects AS (
    SELECT 'summoners' AS source, summonerId AS id, regDate, o
    FROM added_entries JOIN entries USING (response_id, place)
    UNION ALL
    SELECT 'summoners_puuid', puuid, refreshed, TRY_CAST(body AS JSON)
    FROM new_players JOIN (SELECT DISTINCT * FROM profile_responses) USING (response_id)
), extras AS (
    SELECT source, objects.id, regDate, e."key" AS field, e."value" AS v
    FROM objects, json_each(o) e
    WHERE e."key" NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = source)
)
SELECT * FROM {{_described_values}}
