SELECT DISTINCT matchId, gameStartTimestamp, puuid
FROM match_result, unnest(string_split(participants, ',')) AS listed(puuid)
WHERE puuid NOT IN ('', 'BOT')
