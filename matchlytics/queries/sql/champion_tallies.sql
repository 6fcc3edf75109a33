SELECT teamPosition, championId, championName, bansChampionId, count(*) AS "rows", sum(kda) AS kda_sum,
       count(kda) AS kda_rows, count(*) FILTER (win) AS wins, count(win) AS decided_rows
FROM {{cohort_matches}}
GROUP BY ALL
