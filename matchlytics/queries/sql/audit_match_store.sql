SELECT matchId, CASE
    WHEN any_value(h.matchId) IS NULL THEN 'no_header'
    WHEN count(puuid) > 0 AND queueId IS DISTINCT FROM 420 THEN 'wrong_queue'
    WHEN queueId = 420 AND count(puuid) = 0 THEN 'no_rows'
    WHEN queueId = 420 AND count(puuid) <> 10 THEN 'row_count'
    WHEN count(puuid) > count(*) FILTER (list_contains(string_split(participants, ','), puuid))
        THEN 'unlisted_player'
    END AS problem, queueId, count(puuid) AS participant_rows
FROM match_result h FULL JOIN match_by_summoners USING (matchId)
GROUP BY matchId, queueId
HAVING problem IS NOT NULL
