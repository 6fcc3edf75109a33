WITH documents AS (FROM {{_first_documents}} ANTI JOIN match_result USING (matchId))
SELECT * EXCLUDE (slot) FROM {{_participant_rows}} ANTI JOIN match_by_summoners USING (matchId, puuid)
