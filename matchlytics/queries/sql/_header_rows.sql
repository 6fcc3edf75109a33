-- The header rows of a relation called documents.
WITH levels AS (
    SELECT matchId, doc,
           [from_json(doc -> part, '{"gameCreation": "BIGINT", "gameDuration": "BIGINT",
               "gameEndTimestamp": "BIGINT", "gameId": "BIGINT", "gameMode": "VARCHAR", "gameName": "VARCHAR",
               "gameStartTimestamp": "BIGINT", "gameType": "VARCHAR", "gameVersion": "VARCHAR",
               "mapId": "BIGINT", "platformId": "VARCHAR", "queueId": "BIGINT"}')
            FOR part IN ['info', 'metadata']] AS parts
    FROM documents
)
SELECT matchId, participants, any_value(COLUMNS(* EXCLUDE (matchId, participants, priority)) ORDER BY priority)
FROM (
    SELECT matchId, unnest([1, 2]) AS priority, unnest(parts, recursive := true),
           if(json_type(doc, '$.metadata.participants') = 'ARRAY',
              coalesce(array_to_string(doc ->> '$.metadata.participants[*]', ','), ''), NULL) AS participants
    FROM levels
)
GROUP BY matchId, participants
