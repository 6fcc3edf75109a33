WITH games AS (
    SELECT *, puuid AS subject FROM (FROM match_by_summoners UNION ALL FROM {{ingest_match_participants}})
)
SELECT * RENAME (subject AS puuid) FROM {{_event_totals}}
