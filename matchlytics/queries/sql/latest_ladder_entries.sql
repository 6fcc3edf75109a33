SELECT DISTINCT ON (summonerId) * FROM summoners ORDER BY summonerId, regDate DESC
