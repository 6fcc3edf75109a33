SELECT unnest(['all_match_data', 'top_player_table', 'sp_table_by_puuid', 'sp_table_by_championId',
               'summoners_match']) AS "export",
       unnest([games, games, players, champion_groups, games]) AS row_count,
       unnest([players, players, players, champions, players]) AS key_count,
       games
FROM (
    SELECT count(*) AS games, count(DISTINCT puuid) AS players, count(DISTINCT championId) AS champions,
           count(DISTINCT [championId]) AS champion_groups
    FROM {{cohort_matches}}
)
