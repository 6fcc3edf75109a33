WITH answers AS (
    SELECT * FROM {{_landed_profiles}} WHERE summonerId IN (SELECT summonerId FROM {{_refreshed_ladder}})
)
SELECT * FROM {{_merged_profiles}}
