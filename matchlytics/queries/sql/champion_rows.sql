SELECT championId, championName, teamPosition, individualPosition, playedChampSelectPosition, kda, win, lane,
       bansChampionId
FROM {{cohort_matches}}
