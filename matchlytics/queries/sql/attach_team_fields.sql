WITH documents AS {{_first_documents}}
SELECT matchId, slot, puuid, bansChampionId, pickTurn, firstBaron, firstDragon, firstInhibitor, riftHerald
FROM {{_participant_rows}}
