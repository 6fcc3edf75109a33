SELECT p.matchId, p.puuid, u.summonerId, s.regDate AS snapshot_at, s.leaguePoints
FROM match_by_summoners p
LEFT JOIN summoners_puuid u ON u.puuid = p.puuid
LEFT JOIN match_result h ON h.matchId = p.matchId
LEFT JOIN summoners s ON s.summonerId = u.summonerId AND epoch_us(s.regDate) <= h.gameStartTimestamp * 1000
QUALIFY row_number() OVER (PARTITION BY p.matchId, p.puuid ORDER BY s.regDate DESC) = 1
