WITH taken AS (
    SELECT *
    FROM (
        SELECT bool_or(COLUMNS('^(win|first.*|riftHerald)$'))
        FROM match_by_summoners WHERE teamId IS NOT NULL GROUP BY matchId, teamId
    ) UNPIVOT (took FOR objective IN (COLUMNS(* EXCLUDE (win))))
    WHERE took
)
SELECT objective, count(took) AS teams, count(*) FILTER (win) AS wins,
       count(*) FILTER (win) / nullif(count(took), 0) AS win_rate
FROM unnest(['firstBloodKill', 'firstTowerKill', 'firstDragon', 'riftHerald', 'firstBaron', 'firstInhibitor'])
     AS objectives(objective)
LEFT JOIN taken USING (objective)
GROUP BY objective
