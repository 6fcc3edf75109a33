SELECT * FROM match_result WHERE queueId = 420
