SELECT teamPosition, individualPosition, lane, count(*) AS games,
       count(*) / sum(count(*)) OVER (PARTITION BY teamPosition) AS "share",
       count(*) FILTER (playedChampSelectPosition = 0) AS off_position, avg(win::DOUBLE) AS win_rate
FROM match_by_summoners
GROUP BY teamPosition, individualPosition, lane
