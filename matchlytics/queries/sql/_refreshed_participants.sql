-- The participant table after a relation called documents has been stored.
FROM match_by_summoners
UNION ALL
SELECT * EXCLUDE (slot) FROM {{_participant_rows}} ANTI JOIN match_by_summoners USING (matchId, puuid)
