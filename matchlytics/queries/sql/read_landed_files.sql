SELECT response_id, request_key, fetched_at, doc IS NOT NULL AS readable, matchId, queueId,
       doc ->> '$.info.gameVersion' AS gameVersion,
       if(json_type(doc, '$.info.participants') = 'ARRAY', len(players), NULL)::INT AS participant_count,
       if(json_type(doc, '$.info.teams') = 'ARRAY', len(teams), NULL)::INT AS team_count
FROM {{_match_documents}}
