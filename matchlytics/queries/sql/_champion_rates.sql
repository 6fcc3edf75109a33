-- Rates per patch, position and champion over a relation called games.
WITH bans AS (
    SELECT patch, bansChampionId, count(championId) / (any_value(patch_rows) / 2) AS ban_rate
    FROM (SELECT *, count(*) OVER (PARTITION BY patch) AS patch_rows FROM games)
    GROUP BY ALL
), picks AS (
    SELECT patch, teamPosition, championId, avg(kda) AS kda, avg(win::DOUBLE) AS win,
           avg(name_games::DOUBLE) / any_value(position_rows) AS pick_rate, avg(name_games::DOUBLE) AS "count"
    FROM (
        SELECT *, count(championId) OVER (PARTITION BY patch, teamPosition, championName) AS name_games,
               count(*) OVER (PARTITION BY patch, teamPosition) AS position_rows
        FROM games
        WHERE teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
    )
    WHERE championId IS NOT NULL AND championName IS NOT NULL
    GROUP BY ALL
)
SELECT picks.patch, teamPosition, championId, coalesce(kda, 0) AS kda, coalesce(win, 0) AS win, pick_rate,
       "count", coalesce(bansChampionId, 0) AS bansChampionId, coalesce(ban_rate, 0) AS ban_rate
FROM picks LEFT JOIN bans ON picks.patch = bans.patch AND championId = bansChampionId
