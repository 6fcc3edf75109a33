SELECT DISTINCT doc ->> 'puuid' AS puuid, request_key AS summonerId, doc ->> 'name' AS name,
       (doc ->> 'profileIconId')::BIGINT AS profileIconId, (doc ->> 'summonerLevel')::BIGINT AS summonerLevel,
       (doc ->> 'revisionDate')::BIGINT AS revisionDate, fetched_at AS regDate, response_id
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM profile_responses WHERE status = 200)
WHERE puuid IS NOT NULL
