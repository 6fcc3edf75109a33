WITH RECURSIVE seen AS {{_appearances}},
reach(puuid, hops) USING KEY (puuid) AS (
    SELECT puuid, 0 FROM {{latest_cohort}}
    UNION ALL
    SELECT DISTINCT b.puuid, r.hops + 1
    FROM reach r JOIN seen a ON a.puuid = r.puuid JOIN seen b ON b.matchId = a.matchId
    WHERE b.puuid NOT IN (SELECT puuid FROM recurring.reach)
)
SELECT puuid, hops FROM reach FULL JOIN (SELECT DISTINCT puuid FROM seen) USING (puuid)
