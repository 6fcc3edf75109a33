SELECT summonerId, summonerName, leaguePoints,
       strftime(make_timestamp(epoch_us(regDate)), '%Y-%m-%d %H:00:00') AS regDate
FROM {{newest_ladder_rows}} newest
QUALIFY row_number() OVER (PARTITION BY summonerId ORDER BY newest.regDate DESC) = 1
