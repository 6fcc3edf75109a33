WITH listed AS (
    SELECT response_id, fetched_at, unnest(entries) AS e, generate_subscripts(entries, 1) - 1 AS place
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) -> '$.entries[*]' AS entries FROM ladder_responses)
    WHERE status = 200
)
SELECT e ->> 'summonerId' AS summonerId, e ->> 'summonerName' AS summonerName,
       (e ->> 'leaguePoints')::BIGINT AS leaguePoints, (e ->> 'wins')::BIGINT AS wins,
       (e ->> 'losses')::BIGINT AS losses, fetched_at AS regDate, response_id, place::INT AS place
FROM listed
WHERE summonerId IS NOT NULL
