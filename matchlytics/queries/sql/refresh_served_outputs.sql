WITH profiles AS {{_refreshed_profiles}},
cohort AS (FROM profiles ORDER BY regDate DESC NULLS FIRST, puuid LIMIT 300),
documents AS {{_requested_documents}},
games AS (SELECT *, 'all' AS patch FROM {{_refreshed_participants}} SEMI JOIN cohort USING (puuid)),
served AS (
    SELECT 'ranking_table' AS "output", summonerId AS subject, last(leaguePoints ORDER BY regDate)::DOUBLE AS amount
    FROM {{_refreshed_ladder}} GROUP BY summonerId
    UNION ALL SELECT 'player_lookup', puuid, NULL FROM cohort
    UNION ALL SELECT unnest(['all_match_data', 'top_player_table']), puuid, kda FROM games
    UNION ALL SELECT 'champion_table', championId::VARCHAR, kda FROM games
    UNION ALL SELECT 'sp_table_by_puuid', puuid, count(*) FROM games GROUP BY puuid
    UNION ALL SELECT 'sp_table_by_championId', championId::VARCHAR, count(*) FROM games GROUP BY championId
    UNION ALL
    SELECT 'champion_ban_table', bansChampionId::VARCHAR, count(championId) / ((SELECT count(*) FROM games) / 2)
    FROM games WHERE bansChampionId IS NOT NULL GROUP BY bansChampionId
    UNION ALL SELECT 'best_' || teamPosition, championId::VARCHAR, result FROM {{_top_five}}
)
SELECT "output", subject, count(*) AS row_count, sum(amount) AS total FROM served GROUP BY ALL
