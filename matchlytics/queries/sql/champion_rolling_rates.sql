WITH daily AS (
    SELECT championId, "day", count(*) AS games, count(*) FILTER (win) AS wins
    FROM {{_dated_games}}
    GROUP BY ALL
)
SELECT d.championId, d."day", d.games, d.wins, sum(e.games)::BIGINT AS games_7d, sum(e.wins)::BIGINT AS wins_7d,
       sum(e.wins) / sum(e.games) AS win_rate_7d
FROM daily d JOIN daily e ON d.championId = e.championId AND d."day" - e."day" BETWEEN 0 AND 6
GROUP BY ALL
