SELECT response_id, request_key, fetched_at, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc,
       doc ->> '$.metadata.matchId' AS matchId, (doc ->> '$.info.queueId')::BIGINT AS queueId,
       doc -> '$.info.participants[*]' AS players, doc -> '$.info.teams[*]' AS teams
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS parsed FROM match_responses WHERE status = 200)
