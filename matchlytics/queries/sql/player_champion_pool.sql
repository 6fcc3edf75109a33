SELECT puuid, row_number() OVER (PARTITION BY puuid ORDER BY count(*) DESC, championId)::INT AS "rank",
       championId, count(*) AS games, count(*) FILTER (win) AS wins, avg(kda) AS kda,
       count(*) / sum(count(*)) OVER (PARTITION BY puuid) AS "share",
       count(*) OVER (PARTITION BY puuid) AS pool_size
FROM match_by_summoners
WHERE championId IS NOT NULL
GROUP BY puuid, championId
QUALIFY "rank" <= 3
