-- One row per player of the ranked matches in a relation called documents.
SELECT matchId, slot::INT AS slot, players[slot + 1] AS p, teams[slot // 5 + 1] AS team,
       coalesce(p ->> '$.challenges.puuid', p ->> 'puuid') AS puuid
FROM documents, range(10) AS slots(slot)
WHERE queueId = 420
QUALIFY row_number() OVER (PARTITION BY matchId, puuid ORDER BY slot) = 1
