SELECT championId, keystone, count(*) AS games,
       count(*) / sum(count(*)) OVER (PARTITION BY championId) AS "share", avg(win::DOUBLE) AS win_rate
FROM (
    SELECT *, TRY_CAST(TRY_CAST(perks AS JSON) ->> '$.styles[0].selections[0].perk' AS BIGINT) AS keystone
    FROM match_by_summoners
    WHERE championId IS NOT NULL
)
GROUP BY championId, keystone
