SELECT matchId FROM {{read_match_ids}} EXCEPT SELECT matchId FROM match_result
