WITH profiles AS {{_refreshed_profiles}},
cohort AS (FROM profiles ORDER BY regDate DESC NULLS FIRST, puuid LIMIT 300),
documents AS {{_requested_documents}},
participants AS {{_refreshed_participants}},
games AS (SELECT *, 'all' AS patch FROM participants SEMI JOIN cohort USING (puuid))
SELECT 'summoners' AS "output", count(*) AS row_count FROM {{ingest_ladder}}
UNION ALL SELECT 'summoners_puuid', count(*) FROM profiles
UNION ALL SELECT 'match_result', count(*) + (SELECT count(*) FROM documents) FROM match_result
UNION ALL SELECT 'match_by_summoners', count(*) FROM participants
UNION ALL SELECT 'ranking_table', count(DISTINCT summonerId) FROM {{_refreshed_ladder}}
UNION ALL SELECT 'player_lookup', count(*) FROM cohort
UNION ALL SELECT unnest(['all_match_data', 'top_player_table', 'champion_table']), count(*) FROM games
UNION ALL SELECT 'sp_table_by_puuid', count(DISTINCT puuid) FROM games
UNION ALL SELECT 'sp_table_by_championId', count(DISTINCT [championId]) FROM games
UNION ALL SELECT 'champion_ban_table', count(DISTINCT bansChampionId) FROM games
UNION ALL
SELECT 'best_' || teamPosition, count(championId)
FROM unnest(['TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY']) AS positions(teamPosition)
LEFT JOIN {{_top_five}} USING (teamPosition)
GROUP BY teamPosition
