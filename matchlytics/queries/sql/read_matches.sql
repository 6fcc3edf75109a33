SELECT * FROM {{read_landed_files}} WHERE request_key IN (FROM {{new_match_ids}})
