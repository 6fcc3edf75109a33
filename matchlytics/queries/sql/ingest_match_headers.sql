FROM match_result UNION ALL FROM {{flatten_match_header}} ANTI JOIN match_result USING (matchId)
