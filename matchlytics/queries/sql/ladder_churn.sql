WITH listed AS (SELECT DISTINCT summonerId, "day", day_number FROM {{_ladder_days}}),
states AS (
    SELECT *, (summonerId, day_number - 1) IN (SELECT (summonerId, day_number) FROM listed) AS has_stayed,
           (summonerId, day_number + 1) NOT IN (SELECT (summonerId, day_number) FROM listed) AS will_leave,
           day_number = min(day_number) OVER (PARTITION BY summonerId) AS is_new
    FROM listed
)
SELECT "day", count(*) AS players, count(*) FILTER (has_stayed) AS stayed, count(*) FILTER (is_new) AS entered,
       count(*) FILTER (NOT has_stayed AND NOT is_new) AS returned,
       lag(count(*) FILTER (will_leave), 1, 0) OVER (ORDER BY "day") AS departed
FROM states
GROUP BY "day"
