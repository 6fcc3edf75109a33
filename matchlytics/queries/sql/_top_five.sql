-- The published form of the ranking over a relation called games.
SELECT teamPosition, "rank", championId,
       round_even(kda * 10, 0) / 10 AS kda,
       round_even(win * 100 * 10, 0) / 10 AS win,
       round_even(pick_rate * 100 * 10, 0) / 10 AS pick_rate,
       "count", bansChampionId,
       round_even(ban_rate * 100 * 10, 0) / 10 AS ban_rate,
       scaled_kda, scaled_win, scaled_ban, scaled_pick, result
FROM {{_champion_scores}}
WHERE "rank" <= 5
