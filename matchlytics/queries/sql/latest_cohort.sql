SELECT * FROM summoners_puuid ORDER BY regDate DESC NULLS FIRST, puuid LIMIT 300
