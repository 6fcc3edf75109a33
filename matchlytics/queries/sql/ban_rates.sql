WITH games AS {{cohort_matches}}
SELECT bansChampionId, count(championId) / ((SELECT count(*) FROM games) / 2) AS ban_rate
FROM games
WHERE bansChampionId IS NOT NULL
GROUP BY bansChampionId
