SELECT DISTINCT 'ladder_responses' AS feed, * FROM ladder_responses
UNION ALL SELECT DISTINCT 'profile_responses', * FROM profile_responses
UNION ALL SELECT DISTINCT 'match_list_responses', * FROM match_list_responses
UNION ALL SELECT DISTINCT 'match_responses', * FROM match_responses
