SELECT a.puuid AS puuid_a, b.puuid AS puuid_b, count(*) FILTER (a.teamId = b.teamId) AS games_together,
       count(*) FILTER (a.teamId = b.teamId AND a.win AND b.win) AS wins_together,
       count(*) FILTER (a.teamId <> b.teamId) AS games_against
FROM match_by_summoners a JOIN match_by_summoners b ON a.matchId = b.matchId AND a.puuid < b.puuid
GROUP BY a.puuid, b.puuid
HAVING games_together >= 3
