SELECT puuid, teamPosition,
       unnest(['gameLength', 'win', 'kda', 'totalDamageDealtToChampions', 'totalDamageTaken', 'goldPerMinute'])
           AS measure,
       unnest([gameLength, win::DOUBLE, kda, totalDamageDealtToChampions, totalDamageTaken, goldPerMinute])
           AS amount
FROM {{cohort_matches}}
WHERE teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
