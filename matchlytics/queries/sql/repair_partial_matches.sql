WITH short AS (
    SELECT matchId, count(puuid) AS rows_before
    FROM match_result LEFT JOIN match_by_summoners USING (matchId)
    WHERE queueId = 420
    GROUP BY matchId
    HAVING rows_before < 10
), documents AS (
    FROM {{_first_documents}} SEMI JOIN short USING (matchId)
), added AS (
    SELECT matchId, count(*) AS n FROM {{_seats}} ANTI JOIN match_by_summoners USING (matchId, puuid) GROUP BY ALL
)
SELECT matchId, rows_before, rows_before + coalesce(n, 0) AS rows_after, response_id
FROM short LEFT JOIN documents USING (matchId) LEFT JOIN added USING (matchId)
