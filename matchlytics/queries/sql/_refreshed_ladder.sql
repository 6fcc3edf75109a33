SELECT * FROM {{ingest_ladder}} ORDER BY regDate DESC, summonerId LIMIT 300
