WITH RECURSIVE links AS (
    SELECT unnest([puuid_a, puuid_b]) AS puuid, unnest([puuid_b, puuid_a]) AS mate FROM {{frequent_duos}}
), reach AS (
    SELECT puuid, puuid AS origin FROM links GROUP BY puuid HAVING puuid < min(mate)
    UNION
    SELECT mate, origin FROM reach JOIN links USING (puuid) WHERE origin < mate
)
SELECT puuid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT puuid, min(origin) AS group_id FROM reach GROUP BY puuid)
JOIN (SELECT puuid, count(*) AS links FROM links GROUP BY puuid) USING (puuid)
