WITH lines AS (
    SELECT *, fga::BIGINT - oreb + tov + 0.44 * fta AS possessions FROM stg_team_game
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2
), measured AS (
    SELECT if(side = 'offense', own.league_id, other.league_id) AS league_id,
           if(side = 'offense', own.team_id, other.team_id) AS team_id,
           side, own.* EXCLUDE (league_id, team_id), other.dreb AS other_dreb
    FROM lines own JOIN lines other ON own.game_id = other.game_id AND own.team_id <> other.team_id,
         (VALUES ('offense'), ('defense')) sides(side)
)
SELECT league_id, team_id, side, count(*) AS games, avg(possessions) AS pace,
       100 * sum(points + 0 * possessions) / nullif(sum(possessions + 0 * points), 0) AS rating,
       sum(fgm + 0.5 * fg3m + 0 * fga) / nullif(sum(fga + 0 * fgm * fg3m), 0) AS efg_pct,
       sum(tov + 0 * possessions) / nullif(sum(possessions), 0) AS tov_rate,
       sum(oreb + 0 * other_dreb) / nullif(sum(oreb::BIGINT + other_dreb), 0) AS oreb_rate,
       sum(ftm + 0 * fga) / nullif(sum(fga + 0 * ftm), 0) AS ft_rate
FROM measured GROUP BY league_id, team_id, side
