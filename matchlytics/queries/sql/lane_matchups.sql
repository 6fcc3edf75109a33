WITH lanes AS (
    SELECT * FROM match_by_summoners
    WHERE championId IS NOT NULL AND win IS NOT NULL
      AND teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
)
SELECT a.teamPosition, a.championId, b.championId AS opponentId, count(*) AS games,
       count(*) FILTER (a.win) AS wins, avg(a.win::DOUBLE) AS win_rate,
       avg(a.goldPerMinute) AS gold, avg(b.goldPerMinute) AS opponent_gold
FROM lanes a JOIN lanes b ON a.matchId = b.matchId AND a.teamPosition = b.teamPosition AND a.teamId <> b.teamId
GROUP BY ALL
