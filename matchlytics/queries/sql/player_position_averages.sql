WITH measures AS {{_cohort_measures}}
SELECT *
FROM (SELECT puuid, teamPosition, measure, count(*) AS games, avg(amount) AS player_mean FROM measures GROUP BY ALL)
JOIN (SELECT teamPosition, measure, avg(amount) AS position_mean FROM measures GROUP BY ALL)
USING (teamPosition, measure)
