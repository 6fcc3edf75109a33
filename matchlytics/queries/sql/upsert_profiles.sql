WITH answers AS {{_landed_profiles}}
SELECT * FROM {{_merged_profiles}}
