WITH totals AS (
    SELECT 'puuid' AS target, puuid AS subject, 0 AS id, * EXCLUDE (puuid) FROM {{event_totals_by_player}}
    UNION ALL
    SELECT 'championId', championId::VARCHAR, * FROM {{event_totals_by_champion}} WHERE championId IS NOT NULL
)
SELECT target, event,
       row_number() OVER (PARTITION BY target, event ORDER BY total DESC, id, subject)::INT AS "rank",
       subject, total, "count" AS games
FROM totals UNPIVOT (total FOR event IN (COLUMNS(* EXCLUDE (target, subject, id, "count"))))
QUALIFY "rank" <= 5
