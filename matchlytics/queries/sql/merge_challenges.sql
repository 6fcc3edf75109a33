WITH documents AS {{_first_documents}}
SELECT * EXCLUDE (slot, bansChampionId, pickTurn, firstBaron, firstDragon, firstInhibitor, riftHerald)
FROM {{_participant_rows}}
