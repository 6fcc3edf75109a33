SELECT * FROM {{_landed_profiles}} WHERE summonerId IN (SELECT summonerId FROM {{newest_ladder_rows}})
