SELECT * FROM summoners ORDER BY regDate DESC, summonerId LIMIT 300
