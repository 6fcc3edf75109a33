FROM summoners
UNION ALL
SELECT * EXCLUDE (response_id, place)
FROM {{read_ladder}} ANTI JOIN summoners USING (summonerId, regDate)
QUALIFY row_number() OVER (PARTITION BY summonerId, regDate ORDER BY response_id, place) = 1
