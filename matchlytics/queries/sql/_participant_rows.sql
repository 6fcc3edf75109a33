-- The participant rows of a relation called documents, with their slots.
WITH seats AS {{_seats}},
levels AS (
    SELECT matchId, slot, unnest([1, 2]) AS priority,
           unnest([from_json(part, '{"puuid": "VARCHAR", "teamId": "BIGINT", "championId": "BIGINT",
               "championName": "VARCHAR", "teamPosition": "VARCHAR", "individualPosition": "VARCHAR",
               "lane": "VARCHAR", "win": "BOOLEAN", "inhibitorKills": "BIGINT", "turretKills": "BIGINT",
               "pentaKills": "BIGINT", "firstBloodKill": "BOOLEAN", "firstTowerKill": "BOOLEAN",
               "totalDamageDealtToChampions": "BIGINT", "totalDamageTaken": "BIGINT", "perks": "VARCHAR",
               "kda": "DOUBLE", "damagePerMinute": "DOUBLE", "visionScorePerMinute": "DOUBLE",
               "goldPerMinute": "DOUBLE", "gameLength": "DOUBLE", "playedChampSelectPosition": "BIGINT",
               "soloKills": "BIGINT", "quickSoloKills": "BIGINT", "soloBaronKills": "BIGINT"}')
               FOR part IN [json_extract(p, 'challenges'), p]], recursive := true)
    FROM seats
), merged AS (
    SELECT matchId, slot, any_value(COLUMNS(* EXCLUDE (matchId, slot, priority)) ORDER BY priority)
    FROM levels
    GROUP BY matchId, slot
)
SELECT merged.*,
       (team -> 'bans' -> (slot % 5) ->> 'championId')::BIGINT AS bansChampionId,
       (team -> 'bans' -> (slot % 5) ->> 'pickTurn')::BIGINT AS pickTurn,
       (team ->> '$.objectives.baron.first')::BOOLEAN AS firstBaron,
       (team ->> '$.objectives.dragon.first')::BOOLEAN AS firstDragon,
       (team ->> '$.objectives.inhibitor.first')::BOOLEAN AS firstInhibitor,
       (team ->> '$.objectives.riftHerald.first')::BOOLEAN AS riftHerald
FROM merged JOIN seats USING (matchId, slot)
