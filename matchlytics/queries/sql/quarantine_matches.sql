SELECT response_id, request_key, fetched_at, reason FROM {{_judged_matches}} WHERE reason IS NOT NULL
