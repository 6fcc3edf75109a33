-- Totals per subject over a relation called games.
SELECT subject, count(*) AS "count", sum(inhibitorKills)::BIGINT AS inhibitorKills,
       sum(turretKills)::BIGINT AS turretKills, sum(damagePerMinute) AS damagePerMinute,
       sum(visionScorePerMinute) AS visionScorePerMinute, count(*) FILTER (firstBloodKill) AS firstBloodKill,
       count(*) FILTER (firstTowerKill) AS firstTowerKill, sum(pentaKills)::BIGINT AS pentaKills,
       sum(soloKills)::BIGINT AS soloKills, sum(quickSoloKills)::BIGINT AS quickSoloKills,
       sum(soloBaronKills)::BIGINT AS soloBaronKills
FROM games
GROUP BY subject
