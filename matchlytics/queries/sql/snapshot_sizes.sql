SELECT regDate, count(*) AS players, min(leaguePoints) AS lowest_points, max(leaguePoints) AS highest_points
FROM summoners
GROUP BY regDate
