SELECT floor(leaguePoints / 250)::BIGINT * 250 AS band_start, championId, count(*) AS games,
       avg(win::DOUBLE) AS win_rate, count(*) / sum(count(*)) OVER (PARTITION BY band_start) AS pick_share
FROM match_by_summoners JOIN {{points_at_match_time}} USING (matchId, puuid)
WHERE championId IS NOT NULL AND leaguePoints IS NOT NULL
GROUP BY band_start, championId
