SELECT 'ranking_table' AS result, summonerId AS id, summonerName AS name, leaguePoints,
       strftime(make_timestamp(epoch_us(regDate)), '%Y-%m-%d %H:00:00') AS regDate
FROM {{_refreshed_ladder}} newest
QUALIFY row_number() OVER (PARTITION BY summonerId ORDER BY newest.regDate DESC) = 1
UNION ALL
SELECT 'player_lookup', puuid, name, NULL, NULL
FROM (FROM {{_refreshed_profiles}} ORDER BY regDate DESC NULLS FIRST, puuid LIMIT 300)
