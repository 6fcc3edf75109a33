WITH judged AS (
    SELECT feed, response_id, make_timestamp(epoch_us(fetched_at))::DATE AS "day", CASE
        WHEN status = 429 THEN 'throttled'
        WHEN status IS DISTINCT FROM 200 THEN 'failed'
        WHEN json_type(doc) IS DISTINCT FROM if(feed = 'match_list_responses', 'ARRAY', 'OBJECT') THEN 'unreadable'
        WHEN feed = 'ladder_responses'
         AND list_bool_or([(e ->> 'summonerId') IS NULL FOR e IN json_extract(doc, '$.entries[*]')])
            THEN 'entry_without_id'
        WHEN feed = 'profile_responses' AND (doc ->> 'puuid') IS NULL THEN 'no_puuid'
        WHEN feed = 'match_responses' THEN match_reason
        END AS reason
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM {{_responses}})
    LEFT JOIN (SELECT response_id, reason AS match_reason FROM {{quarantine_matches}}) USING (response_id)
)
SELECT feed, "day", reason, count(*) AS responses, min(response_id) AS example_id,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, "day") AS "share"
FROM judged
GROUP BY feed, "day", reason
