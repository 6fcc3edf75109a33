WITH documents AS {{_first_documents}}
SELECT matchId, slot, puuid FROM {{_seats}}
