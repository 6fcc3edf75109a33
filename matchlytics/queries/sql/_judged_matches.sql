SELECT *, CASE
    WHEN doc IS NULL THEN 'unreadable'
    WHEN matchId IS NULL OR queueId IS NULL THEN 'no_header'
    WHEN queueId <> 420 THEN NULL
    WHEN len(players) < 10 THEN 'few_participants'
    WHEN list_bool_or([(p ->> 'puuid') IS NULL OR (p ->> 'challenges') IS NULL OR (p ->> 'perks') IS NULL
                       FOR p IN players[1:10]]) THEN 'incomplete_participant'
    WHEN len(teams) < 2
      OR list_bool_or([coalesce(json_array_length(t, '$.bans'), 0) < 5 OR (t ->> 'objectives') IS NULL
                       FOR t IN teams[1:2]]) THEN 'incomplete_teams'
    END AS reason
FROM {{_match_documents}}
