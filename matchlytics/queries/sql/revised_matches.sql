WITH documents AS (
    FROM {{_judged_matches}}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY fetched_at DESC, response_id DESC) = 1
), landed_fields AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{_header_rows}})
    UNPIVOT INCLUDE NULLS (landed FOR field IN (COLUMNS(* EXCLUDE (matchId))))
), stored_fields AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM match_result)
    UNPIVOT INCLUDE NULLS ("stored" FOR field IN (COLUMNS(* EXCLUDE (matchId))))
)
SELECT matchId, response_id, field, "stored", landed
FROM stored_fields JOIN landed_fields USING (matchId, field) JOIN documents USING (matchId)
WHERE "stored" IS DISTINCT FROM landed
