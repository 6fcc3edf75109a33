WITH numbered AS (
    SELECT puuid, win, row_number() OVER (PARTITION BY puuid ORDER BY gameStartTimestamp, matchId) AS game,
           game - row_number() OVER (PARTITION BY puuid, win ORDER BY gameStartTimestamp, matchId) AS run
    FROM {{_dated_games}}
), runs AS (
    SELECT puuid, win, count(*) AS n, max(game) AS last_game FROM numbered GROUP BY puuid, win, run
)
SELECT puuid, sum(n)::BIGINT AS games, max(if(win, n, 0)) AS longest_win_streak,
       max(if(win, 0, n)) AS longest_loss_streak, arg_max(if(win, n, -n), last_game) AS current_streak
FROM runs
GROUP BY puuid
