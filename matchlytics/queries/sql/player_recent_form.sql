SELECT matchId, puuid, count(*) OVER earlier AS games_before, count(*) FILTER (win) OVER earlier AS wins_before,
       avg(win::DOUBLE) OVER recent AS recent_win_rate, avg(kda) OVER recent AS recent_kda
FROM {{_dated_games}}
WINDOW career AS (PARTITION BY puuid ORDER BY gameStartTimestamp, matchId),
       earlier AS (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
