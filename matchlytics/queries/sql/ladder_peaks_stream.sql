SELECT summonerId, min(regDate) AS first_seen, max(regDate) AS last_seen,
       first(leaguePoints ORDER BY regDate DESC, leaguePoints DESC) AS latest_points,
       max(leaguePoints) AS peak_points, first(regDate ORDER BY leaguePoints DESC, regDate) AS peak_at
FROM {{read_ladder}}
WHERE leaguePoints IS NOT NULL
GROUP BY summonerId
