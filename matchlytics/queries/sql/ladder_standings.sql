WITH daily AS (
    SELECT "day", summonerId, summonerName, leaguePoints
    FROM {{_ladder_days}}
    WHERE leaguePoints IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY "day", summonerId ORDER BY regDate DESC) = 1
)
SELECT *, lag("day") OVER w AS previous_day, leaguePoints - lag(leaguePoints) OVER w AS points_change,
       lag("rank") OVER w - "rank" AS rank_change
FROM (SELECT *, rank() OVER (PARTITION BY "day" ORDER BY leaguePoints DESC) AS "rank" FROM daily)
WINDOW w AS (PARTITION BY summonerId ORDER BY "day")
