WITH games AS {{_patched_games}}
SELECT patch, teamPosition, "rank", championId, "count", kda, win, pick_rate, ban_rate, result
FROM {{_champion_scores}}
WHERE "rank" <= 5
