SELECT matchId, count(*) FILTER (is_header) AS header_rows, count(*) FILTER (NOT is_header) AS participant_rows
FROM (
    SELECT matchId, true AS is_header FROM {{ingest_match_headers}}
    UNION ALL SELECT matchId, false FROM match_by_summoners
    UNION ALL SELECT matchId, false FROM {{ingest_match_participants}}
)
GROUP BY matchId
