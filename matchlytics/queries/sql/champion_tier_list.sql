WITH games AS (SELECT *, 'all' AS patch FROM match_by_summoners)
SELECT teamPosition, championId, "count", kda, win, pick_rate, ban_rate, result, "rank"
FROM {{_champion_scores}}
