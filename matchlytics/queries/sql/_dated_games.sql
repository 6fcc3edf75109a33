SELECT p.*, gameStartTimestamp, make_timestamp(gameStartTimestamp * 1000)::DATE AS "day"
FROM match_by_summoners p JOIN match_result USING (matchId)
WHERE gameStartTimestamp IS NOT NULL AND win IS NOT NULL
