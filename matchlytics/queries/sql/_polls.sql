SELECT request_key AS puuid, response_id, fetched_at, list_distinct((doc ->> '$[*]')[1:5]) AS ids
FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM match_list_responses WHERE status = 200)
WHERE json_type(doc) = 'ARRAY'
