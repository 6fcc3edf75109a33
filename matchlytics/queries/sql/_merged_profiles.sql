-- The player table after the landed profiles in a relation called answers.
SELECT * FROM summoners_puuid WHERE puuid NOT IN (SELECT puuid FROM answers)
UNION ALL
SELECT a.puuid,
       if(s.puuid IS NULL, first_value(a.summonerId) OVER (PARTITION BY a.puuid ORDER BY a.regDate, response_id),
          s.summonerId),
       a.name, a.profileIconId, a.summonerLevel, a.revisionDate, a.regDate
FROM answers a LEFT JOIN summoners_puuid s ON s.puuid = a.puuid
QUALIFY row_number() OVER (PARTITION BY a.puuid ORDER BY a.regDate DESC, response_id DESC) = 1
