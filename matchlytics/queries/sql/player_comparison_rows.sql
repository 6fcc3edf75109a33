SELECT puuid, teamPosition AS "Position", gameLength AS "Game Length", win AS "Win", kda AS "KDA",
       totalDamageDealtToChampions AS "Damage", totalDamageTaken AS "Damage Taken", goldPerMinute AS "Gold"
FROM {{cohort_matches}}
