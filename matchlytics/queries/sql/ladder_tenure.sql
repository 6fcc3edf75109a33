WITH listed AS {{_ladder_days}}
SELECT summonerId, min("day") AS first_day, max("day") AS last_day, count(DISTINCT "day") AS "days",
       max(leaguePoints) AS peak_points, max("day") = (SELECT max("day") FROM listed) AS ongoing
FROM (SELECT *, day_number - dense_rank() OVER (PARTITION BY summonerId ORDER BY "day") AS stay FROM listed)
GROUP BY summonerId, stay
