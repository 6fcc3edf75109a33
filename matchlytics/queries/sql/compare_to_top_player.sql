WITH mains AS (
    SELECT puuid, measure, teamPosition, avg(amount) AS player_mean
    FROM {{_cohort_measures}}
    GROUP BY puuid, measure, teamPosition
    QUALIFY row_number() OVER (PARTITION BY puuid, measure ORDER BY count(*) DESC, teamPosition) = 1
), scores AS (
    SELECT puuid, (SELECT leaguePoints FROM summoners s WHERE s.summonerId = c.summonerId
                   ORDER BY s.regDate DESC LIMIT 1) AS points
    FROM {{latest_cohort}} c
)
SELECT puuid, measure, teamPosition, first_value(puuid) OVER w AS top_puuid, player_mean,
       first_value(player_mean) OVER w AS top_mean
FROM mains JOIN scores USING (puuid)
WINDOW w AS (PARTITION BY teamPosition, measure ORDER BY points DESC NULLS LAST, puuid)
