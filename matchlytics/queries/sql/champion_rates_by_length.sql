SELECT floor(gameLength / 300)::BIGINT * 300 AS band_start, championId, count(*) AS games,
       avg(win::DOUBLE) AS win_rate, count(*) / sum(count(*)) OVER (PARTITION BY band_start) AS pick_share
FROM match_by_summoners
WHERE championId IS NOT NULL AND gameLength IS NOT NULL
GROUP BY band_start, championId
