SELECT p.*, split_part(gameVersion, '.', 1) || '.' || split_part(gameVersion, '.', 2) AS patch
FROM match_by_summoners p JOIN match_result USING (matchId)
WHERE regexp_full_match(split_part(gameVersion, '.', 1), '[0-9]{1,9}')
  AND regexp_full_match(split_part(gameVersion, '.', 2), '[0-9]{1,9}')
