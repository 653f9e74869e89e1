"""Reference SQL of the measures, report and analytics queries, for DuckDB.

Each constant is the final SELECT of one query; ``REPORT_NEEDS`` names the
model tables it reads, and ``query_sql`` prefixes them as common table
expressions from ``model_sql``.  Approximate queries and the
learned model have no entry: their results are checked against exact
versions or held-out quality in the tests instead.
"""

from __future__ import annotations

from starforge.plans.model_sql import with_model

_SRC = "CASE source WHEN 'historical' THEN 0 ELSE 1 END"

REPORT_CTES: dict[str, tuple[str, tuple[str, ...]]] = {
    "wdl": ("""
SELECT d.team_key, d.team_name,
       count(s.team_key) FILTER (WHERE s.goals_for > s.goals_against) AS wins,
       count(s.team_key) FILTER (WHERE s.goals_for = s.goals_against) AS draws,
       count(s.team_key) FILTER (WHERE s.goals_for < s.goals_against) AS losses
FROM dim_team d LEFT JOIN sides s ON s.team_key = d.team_key GROUP BY d.team_key, d.team_name
""", ("dim_team", "sides")),
    "played": ("""
SELECT d.team_key, d.team_name, count(DISTINCT s.match_key) AS matches
FROM dim_team d LEFT JOIN sides s ON s.team_key = d.team_key GROUP BY d.team_key, d.team_name
""", ("dim_team", "sides")),
    "titles": ("""
SELECT d.team_key, d.team_name, count(t.tournament_id) AS titles
FROM dim_team d LEFT JOIN dim_tournament t ON t.winner = d.team_name GROUP BY d.team_key, d.team_name
""", ("dim_team", "dim_tournament")),
    "shootouts": ("""
SELECT d.team_key, d.team_name, count(DISTINCT s.match_key) FILTER (WHERE s.penalty_shootout) AS shootout_matches
FROM dim_team d LEFT JOIN sides s ON s.team_key = d.team_key GROUP BY d.team_key, d.team_name
""", ("dim_team", "sides")),
    "detail_sides": ("""
SELECT DISTINCT match_key, team_key, home_xg, away_xg, home_score, away_score FROM (
  SELECT m.match_key, m.home_team_key AS team_key, d.home_xg, d.away_xg, m.home_score, m.away_score
  FROM fact_matches_current_detail d JOIN fact_matches m ON m.match_key = d.match_key
  UNION ALL
  SELECT m.match_key, m.away_team_key, d.home_xg, d.away_xg, m.home_score, m.away_score
  FROM fact_matches_current_detail d JOIN fact_matches m ON m.match_key = d.match_key) x
WHERE team_key IS NOT NULL
""", ("fact_matches_current_detail", "fact_matches")),
    "goals_with_year": ("""
SELECT g.*, t.year, t.tournament_id FROM fact_goals g JOIN fact_matches m ON m.match_key = g.match_key
JOIN dim_tournament t ON t.tournament_id = m.tournament_id
""", ("fact_goals", "fact_matches", "dim_tournament")),
    "bookings_with_year": ("""
SELECT b.*, t.year FROM fact_bookings b JOIN fact_matches m ON m.match_key = b.match_key
JOIN dim_tournament t ON t.tournament_id = m.tournament_id
""", ("fact_bookings", "fact_matches", "dim_tournament")),
    "played_sides": ("""
SELECT * FROM sides WHERE team_name IS NOT NULL AND opponent_name IS NOT NULL AND team_name <> opponent_name
""", ("sides",)),
    "numbered_sides": (f"""
SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY match_date NULLS LAST, {_SRC}, source_match_id) AS seq
FROM played_sides WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL
""", ("played_sides",)),
    "men_goals": ("""
SELECT DISTINCT g.goal_id, g.player_id, m.tournament_id FROM hist_goals g
JOIN hist_matches m ON m.match_id = g.match_id
JOIN hist_tournaments t ON t.tournament_id = m.tournament_id
WHERE t.tournament_name ILIKE '%men%' AND NOT t.tournament_name ILIKE '%women%'
  AND (g.own_goal IS DISTINCT FROM 1)
""", ()),
    "referee_rates": ("""
SELECT m.referee_id, count(*) AS matches, COALESCE(sum(e.yellow), 0) AS yellow, COALESCE(sum(e.red), 0) AS red,
       CAST(COALESCE(sum(e.yellow), 0) + COALESCE(sum(e.red), 0) AS DOUBLE) / count(*) AS cards_per_match
FROM latest_cur_matches m LEFT JOIN (
  SELECT match_id, count(*) FILTER (WHERE event_type = 'Yellow Card') AS yellow,
         count(*) FILTER (WHERE event_type = 'Red Card') AS red
  FROM events_once WHERE event_type IN ('Yellow Card', 'Red Card') GROUP BY match_id) e ON e.match_id = m.match_id
WHERE m.status = 'Completed' AND m.referee_id IS NOT NULL GROUP BY m.referee_id
""", ("latest_cur_matches", "events_once")),
}

REPORT_SQL: dict[str, tuple[str, tuple[str, ...]]] = {
    "team_match_sides": ("""
SELECT source, source_match_id, side, team_name, opponent_name, goals_for, goals_against, penalty_shootout FROM sides
""", ("sides",)),
    "matches_played": ("SELECT team_name, matches FROM played", ("played",)),
    "wins_draws_losses": ("SELECT team_name, wins, draws, losses FROM wdl", ("wdl",)),
    "title_wins": ("SELECT team_name, titles FROM titles", ("titles",)),
    "goals_scored": ("""
SELECT d.team_name, count(g.goal_key) AS goals FROM dim_team d
LEFT JOIN fact_goals g ON g.team_key = d.team_key AND NOT g.own_goal GROUP BY d.team_name
""", ("dim_team", "fact_goals")),
    "in_play_penalty_goals": ("""
SELECT d.team_name, count(g.goal_key) AS penalty_goals FROM dim_team d
LEFT JOIN fact_goals g ON g.team_key = d.team_key AND g.source = 'historical' AND g.penalty GROUP BY d.team_name
""", ("dim_team", "fact_goals")),
    "shootout_goals": ("""
SELECT d.team_name, count(g.goal_key) AS shootout_goals FROM dim_team d
LEFT JOIN fact_goals g ON g.team_key = d.team_key AND g.source = 'current' AND g.penalty GROUP BY d.team_name
""", ("dim_team", "fact_goals")),
    "shootout_matches": ("SELECT team_name, shootout_matches FROM shootouts", ("shootouts",)),
    "card_counts": ("""
SELECT d.team_name, count(b.booking_key) FILTER (WHERE b.card_type = 'Yellow') AS yellow,
       count(b.booking_key) FILTER (WHERE b.card_type = 'Second Yellow') AS second_yellow,
       count(b.booking_key) FILTER (WHERE b.card_type = 'Red') AS red, count(b.booking_key) AS total_cards
FROM dim_team d LEFT JOIN fact_bookings b ON b.team_key = d.team_key GROUP BY d.team_name
""", ("dim_team", "fact_bookings")),
    "avg_possession": ("""
SELECT d.team_name, avg(CAST(s.possession_pct AS DOUBLE)) AS avg_possession
FROM fact_match_team_stats_current s JOIN dim_team d ON d.team_key = s.team_key GROUP BY d.team_name
""", ("fact_match_team_stats_current", "dim_team")),
    "avg_shots_per_match": ("""
SELECT d.team_name, CAST(sum(s.total_shots) AS DOUBLE) / NULLIF(count(DISTINCT s.match_key), 0) AS avg_shots
FROM fact_match_team_stats_current s JOIN dim_team d ON d.team_key = s.team_key GROUP BY d.team_name
""", ("fact_match_team_stats_current", "dim_team")),
    "avg_xg_per_match": ("""
SELECT d.team_name, avg(CAST(x.home_xg + x.away_xg AS DOUBLE)) AS avg_xg
FROM detail_sides x JOIN dim_team d ON d.team_key = x.team_key
WHERE x.home_xg IS NOT NULL AND x.away_xg IS NOT NULL GROUP BY d.team_name
""", ("detail_sides", "dim_team")),
    "total_xg_and_goals": ("""
SELECT d.team_name, CAST(sum(x.home_xg + x.away_xg) AS DOUBLE) AS total_xg,
       CAST(sum(x.home_score + x.away_score) AS BIGINT) AS total_goals
FROM detail_sides x JOIN dim_team d ON d.team_key = x.team_key GROUP BY d.team_name
""", ("detail_sides", "dim_team")),
    "overview_kpis": ("""
SELECT (SELECT count(*) FROM fact_matches) AS matches,
       (SELECT count(*) FROM fact_goals WHERE NOT own_goal) AS goals,
       (SELECT count(*) FROM fact_bookings WHERE card_type = 'Yellow') AS yellow_cards,
       (SELECT count(*) FROM fact_bookings WHERE card_type = 'Second Yellow') AS second_yellow_cards
""", ("fact_matches", "fact_goals", "fact_bookings")),
    "goals_by_year": ("""
SELECT y.year, count(g.goal_key) AS goals FROM (SELECT DISTINCT year FROM dim_tournament) y
LEFT JOIN goals_with_year g ON g.year = y.year AND NOT g.own_goal GROUP BY y.year
""", ("dim_tournament", "goals_with_year")),
    "top_teams_by_wins": ("""
SELECT team_name, wins, row_number() OVER (ORDER BY wins DESC, team_name) AS position FROM wdl WHERE wins > 0
""", ("wdl",)),
    "matches_by_host": ("""
SELECT t.host_country, count(*) AS matches FROM fact_matches m
JOIN dim_tournament t ON t.tournament_id = m.tournament_id GROUP BY t.host_country
""", ("fact_matches", "dim_tournament")),
    "host_countries": ("""
SELECT h.tournament_id, h.year, h.host_label, h.host_position, h.joint_hosts, h.host_country, d.team_key,
       COALESCE(m.matches, 0) AS matches
FROM (SELECT tournament_id, year, host_label, joint_hosts, host_position, trim(part) AS host_country
      FROM (SELECT tournament_id, year, host_country AS host_label, len(parts) AS joint_hosts,
                   unnest(range(1, len(parts) + 1)) AS host_position, unnest(parts) AS part
            FROM (SELECT *, regexp_split_to_array(host_country, ', | / ') AS parts FROM dim_tournament))) h
LEFT JOIN aliases a ON a.source_name = h.host_country
LEFT JOIN dim_team d ON d.team_name = COALESCE(a.canonical_name, h.host_country)
LEFT JOIN (SELECT tournament_id, count(*) AS matches FROM fact_matches GROUP BY tournament_id) m
  ON m.tournament_id = h.tournament_id
""", ("dim_tournament", "aliases", "dim_team", "fact_matches")),
    "stage_goal_rates": ("""
SELECT t.year, s.stage_name, s.is_knockout, count(*) AS matches, sum(m.home_score + m.away_score) AS goals,
       sum(m.home_score + m.away_score) / count(*) AS goals_per_match,
       avg(CASE WHEN m.home_score = m.away_score THEN 1.0 ELSE 0.0 END) AS draw_share,
       avg(CASE WHEN m.extra_time THEN 1.0 ELSE 0.0 END) AS extra_time_share,
       avg(CASE WHEN m.penalty_shootout THEN 1.0 ELSE 0.0 END) AS shootout_share
FROM fact_matches m JOIN dim_tournament t ON t.tournament_id = m.tournament_id
LEFT JOIN dim_stage s ON s.stage_key = m.stage_key
WHERE m.home_score IS NOT NULL AND m.away_score IS NOT NULL
GROUP BY m.tournament_id, m.stage_key, t.year, s.stage_name, s.is_knockout
""", ("fact_matches", "dim_tournament", "dim_stage")),
    "team_summary": ("""
SELECT p.team_name, p.matches AS played, w.wins, w.draws, w.losses, t.titles
FROM played p JOIN wdl w ON w.team_key = p.team_key JOIN titles t ON t.team_key = p.team_key
""", ("played", "wdl", "titles")),
    "team_result_split": ("""
SELECT team_name, result, n AS count, CAST(n AS DOUBLE) / (wins + draws + losses) AS share FROM (
  SELECT team_name, 'Win' AS result, wins AS n, wins, draws, losses FROM wdl
  UNION ALL SELECT team_name, 'Draw', draws, wins, draws, losses FROM wdl
  UNION ALL SELECT team_name, 'Loss', losses, wins, draws, losses FROM wdl) x
WHERE wins + draws + losses > 0
""", ("wdl",)),
    "editions_won": ("""
SELECT winner AS team_name, year FROM dim_tournament WHERE winner IS NOT NULL
""", ("dim_tournament",)),
    "penalty_kpis": ("""
SELECT count(*) FILTER (WHERE source = 'historical' AND penalty) AS in_play_penalty_goals,
       count(*) FILTER (WHERE source = 'current' AND penalty) AS shootout_goals FROM fact_goals
""", ("fact_goals",)),
    "top_shootout_teams": ("""
SELECT * FROM (SELECT row_number() OVER (ORDER BY shootout_matches DESC, team_name) AS position, team_name,
       shootout_matches FROM shootouts WHERE shootout_matches > 0) x WHERE position <= 10
""", ("shootouts",)),
    "penalty_trend": ("""
SELECT y.year, count(g.goal_key) FILTER (WHERE g.source = 'historical') AS in_play_penalty_goals,
       count(g.goal_key) FILTER (WHERE g.source = 'current') AS shootout_goals
FROM (SELECT DISTINCT year FROM dim_tournament) y
LEFT JOIN goals_with_year g ON g.year = y.year AND g.penalty GROUP BY y.year
""", ("dim_tournament", "goals_with_year")),
    "cards_by_year": ("""
SELECT y.year, count(b.booking_key) FILTER (WHERE b.card_type = 'Yellow') AS yellow_cards,
       count(b.booking_key) FILTER (WHERE b.card_type = 'Second Yellow') AS second_yellow_cards
FROM (SELECT DISTINCT year FROM dim_tournament) y
LEFT JOIN bookings_with_year b ON b.year = y.year GROUP BY y.year
""", ("dim_tournament", "bookings_with_year")),
    "cards_by_team": ("""
SELECT d.team_name, b.card_type, count(*) AS cards FROM fact_bookings b
JOIN dim_team d ON d.team_key = b.team_key GROUP BY d.team_name, b.card_type
""", ("fact_bookings", "dim_team")),
    "cards_by_source": ("""
SELECT year, source, count(*) AS cards FROM bookings_with_year GROUP BY year, source
""", ("bookings_with_year",)),
    "card_distribution": ("""
SELECT card_type, count(*) AS cards, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM fact_bookings GROUP BY card_type
""", ("fact_bookings",)),
    "edition_awards": ("""
SELECT m.award_name, m.player_name, COALESCE(a.canonical_name, m.team_name) AS team_name, m.tournament_id
FROM manual_awards m LEFT JOIN aliases a ON a.source_name = m.team_name
WHERE m.tournament_id = 'GC-2026' AND COALESCE(a.canonical_name, m.team_name) IN (SELECT team_name FROM dim_team)
""", ("manual_awards", "aliases", "dim_team")),
    "edition_kpis": ("""
SELECT t.tournament_id,
       (SELECT count(*) FROM fact_matches m WHERE m.tournament_id = t.tournament_id) AS matches,
       (SELECT count(*) FROM fact_matches m WHERE m.tournament_id = t.tournament_id AND m.penalty_shootout) AS shootout_matches,
       (SELECT count(*) FROM goals_with_year g WHERE g.tournament_id = t.tournament_id AND g.source = 'current'
          AND g.penalty) AS shootout_goals
FROM dim_tournament t
""", ("dim_tournament", "fact_matches", "goals_with_year")),
    "match_quality": ("""
SELECT (SELECT avg(CAST(possession_pct AS DOUBLE)) FROM fact_match_team_stats_current) AS avg_possession,
       (SELECT CAST(sum(total_shots) AS DOUBLE) / NULLIF(count(DISTINCT match_key), 0)
          FROM fact_match_team_stats_current) AS avg_shots_per_match,
       (SELECT avg(CAST(home_xg + away_xg AS DOUBLE)) FROM fact_matches_current_detail
          WHERE home_xg IS NOT NULL AND away_xg IS NOT NULL) AS avg_xg_per_match
""", ("fact_match_team_stats_current", "fact_matches_current_detail")),
    "xg_vs_goals": ("""
SELECT m.source_match_id, CAST(d.home_xg + d.away_xg AS DOUBLE) AS total_xg, m.home_score + m.away_score AS total_goals
FROM fact_matches_current_detail d JOIN fact_matches m ON m.match_key = d.match_key
""", ("fact_matches_current_detail", "fact_matches")),
    "top_players_by_value": ("""
SELECT x.position, x.raw_player_id, x.player_name, d.team_name, x.market_value_eur FROM (
  SELECT row_number() OVER (ORDER BY market_value_eur DESC, raw_player_id) AS position, *
  FROM dim_player_current WHERE market_value_eur IS NOT NULL) x
LEFT JOIN dim_team d ON d.team_key = x.team_key WHERE x.position <= 15
""", ("dim_player_current", "dim_team")),
    "venue_details": ("""
SELECT v.stadium_name, v.city, v.country, a.capacity, a.elevation_meters, a.latitude, a.longitude
FROM dim_venue_current_attributes a JOIN dim_venue v ON v.venue_key = a.venue_key
""", ("dim_venue_current_attributes", "dim_venue")),
    "match_card": ("""
SELECT m.source, m.source_match_id, h.team_name AS home_team, a.team_name AS away_team,
       CAST(m.home_score AS VARCHAR) || ' - ' || CAST(m.away_score AS VARCHAR) AS score
FROM fact_matches m LEFT JOIN dim_team h ON h.team_key = m.home_team_key
LEFT JOIN dim_team a ON a.team_key = m.away_team_key
""", ("fact_matches", "dim_team")),
    "match_timeline": ("""
SELECT m.source_match_id,
       row_number() OVER (PARTITION BY e.match_key ORDER BY e.minute NULLS LAST, e.event_key) AS seq,
       e.minute, e.event_type, p.player_name, d.team_name
FROM fact_match_events_current e JOIN fact_matches m ON m.match_key = e.match_key
LEFT JOIN dim_player_current p ON p.player_key = e.player_key LEFT JOIN dim_team d ON d.team_key = e.team_key
""", ("fact_match_events_current", "fact_matches", "dim_player_current", "dim_team")),
    "match_team_comparison": ("""
SELECT m.source_match_id, d.team_name, CAST(s.possession_pct AS DOUBLE) AS possession_pct, s.total_shots,
       s.shots_on_target, s.corners
FROM fact_match_team_stats_current s JOIN fact_matches m ON m.match_key = s.match_key
JOIN dim_team d ON d.team_key = s.team_key
""", ("fact_match_team_stats_current", "fact_matches", "dim_team")),
    "match_officials": ("""
SELECT m.source_match_id, x.referee_id, p.player_name AS player_of_the_match, d.team_name AS potm_team
FROM fact_matches_current_detail x JOIN fact_matches m ON m.match_key = x.match_key
LEFT JOIN dim_player_current p ON p.player_key = x.player_of_the_match_key
LEFT JOIN dim_team d ON d.team_key = p.team_key
""", ("fact_matches_current_detail", "fact_matches", "dim_player_current", "dim_team")),
    "referee_card_rates": ("SELECT * FROM referee_rates", ("referee_rates",)),
    "head_to_head": ("""
SELECT least(team_name, opponent_name) AS team_a, greatest(team_name, opponent_name) AS team_b,
       count(*) AS matches,
       count(*) FILTER (WHERE (team_name < opponent_name AND goals_for > goals_against)
                           OR (team_name > opponent_name AND goals_for < goals_against)) AS team_a_wins,
       count(*) FILTER (WHERE (team_name < opponent_name AND goals_for < goals_against)
                           OR (team_name > opponent_name AND goals_for > goals_against)) AS team_b_wins,
       count(*) FILTER (WHERE goals_for = goals_against) AS draws
FROM played_sides WHERE side = 'home' GROUP BY 1, 2
""", ("played_sides",)),
    "host_advantage": ("""
SELECT is_host, count(*) AS sides,
       CAST(count(*) FILTER (WHERE goals_for > goals_against) AS DOUBLE) / count(*) AS win_rate,
       CAST(count(*) FILTER (WHERE goals_for = goals_against) AS DOUBLE) / count(*) AS draw_rate,
       CAST(count(*) FILTER (WHERE goals_for < goals_against) AS DOUBLE) / count(*) AS loss_rate
FROM (SELECT s.*, COALESCE(list_contains(list_transform(string_split(t.host_country, ', '), lambda x: trim(x)),
                                         s.team_name), FALSE) AS is_host
      FROM played_sides s JOIN dim_tournament t ON t.tournament_id = s.tournament_id
      WHERE s.source = 'historical' AND s.goals_for IS NOT NULL AND s.goals_against IS NOT NULL) x
GROUP BY is_host
""", ("played_sides", "dim_tournament")),
    "team_form_rolling": ("""
SELECT team_name, source, source_match_id, match_date, points,
       CAST(sum(points) OVER w AS INTEGER) AS form_points, CAST(count(*) OVER w AS INTEGER) AS matches_in_window
FROM (SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points
      FROM numbered_sides) x
WINDOW w AS (PARTITION BY team_name ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
""", ("numbered_sides",)),
    "scoring_streaks": ("""
SELECT team_name, length AS longest_streak, streak_start, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY length DESC, first_seq) AS rn FROM (
    SELECT team_name, run, count(*) AS length, min(seq) AS first_seq,
           arg_min(match_date, seq) AS streak_start, arg_max(match_date, seq) AS streak_end
    FROM (SELECT *, seq - row_number() OVER (PARTITION BY team_name ORDER BY seq) AS run
          FROM numbered_sides WHERE goals_for >= 1) s
    GROUP BY team_name, run) r) b
WHERE rn = 1
""", ("numbered_sides",)),
    "goal_minute_distribution": ("""
SELECT source, CASE WHEN minute > 90 THEN 91 WHEN minute IS NOT NULL
                    THEN CAST(floor((greatest(minute, 1) - 1) / 15) * 15 + 1 AS INTEGER) END AS band_start,
       count(*) AS goals
FROM fact_goals WHERE NOT own_goal GROUP BY 1, 2
""", ("fact_goals",)),
    "top_scorers": ("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY goals DESC, player_id) AS INTEGER) AS position, player_id, goals
  FROM (SELECT player_id, count(DISTINCT goal_id) AS goals FROM men_goals WHERE player_id IS NOT NULL
        GROUP BY player_id) p) x WHERE position <= 20
""", ("men_goals",)),
    "current_scorer_leaderboard": ("""
SELECT x.position, x.raw_player_id, x.player_name, d.team_name, x.goals, x.assists FROM (
  SELECT row_number() OVER (ORDER BY goals DESC, assists DESC, raw_player_id) AS position, * FROM (
    SELECT p.raw_player_id, p.player_name, p.team_key,
           count(*) FILTER (WHERE e.event_type = 'Goal') AS goals,
           count(*) FILTER (WHERE e.event_type = 'Assist') AS assists
    FROM fact_match_events_current e JOIN dim_player_current p ON p.player_key = e.player_key
    GROUP BY p.raw_player_id, p.player_name, p.team_key) a WHERE goals + assists >= 1) x
LEFT JOIN dim_team d ON d.team_key = x.team_key WHERE x.position <= 20
""", ("fact_match_events_current", "dim_player_current", "dim_team")),
    "squad_value_by_team": ("""
SELECT d.team_name, count(*) AS players, count(p.market_value_eur) AS valued_players,
       CAST(sum(p.market_value_eur) AS BIGINT) AS total_value, max(p.market_value_eur) AS max_value
FROM dim_player_current p JOIN dim_team d ON d.team_key = p.team_key GROUP BY d.team_name
""", ("dim_player_current", "dim_team")),
    "group_standings": ("""
SELECT *, CAST(row_number() OVER (PARTITION BY group_letter ORDER BY points DESC, goal_difference DESC,
              goals_for DESC, team_name) AS INTEGER) AS rank FROM (
  SELECT t.group_letter, t.team_name, CAST(count(s.team_id) AS INTEGER) AS played,
         CAST(count(s.team_id) FILTER (WHERE s.gf > s.ga) AS INTEGER) AS wins,
         CAST(count(s.team_id) FILTER (WHERE s.gf = s.ga) AS INTEGER) AS draws,
         CAST(count(s.team_id) FILTER (WHERE s.gf < s.ga) AS INTEGER) AS losses,
         CAST(COALESCE(sum(s.gf), 0) AS INTEGER) AS goals_for, CAST(COALESCE(sum(s.ga), 0) AS INTEGER) AS goals_against,
         CAST(COALESCE(sum(s.gf), 0) - COALESCE(sum(s.ga), 0) AS INTEGER) AS goal_difference,
         CAST(3 * count(s.team_id) FILTER (WHERE s.gf > s.ga) + count(s.team_id) FILTER (WHERE s.gf = s.ga)
              AS INTEGER) AS points
  FROM cur_teams t LEFT JOIN (
    SELECT home_team_id AS team_id, home_score AS gf, away_score AS ga FROM gm
    UNION ALL SELECT away_team_id, away_score, home_score FROM gm) s ON s.team_id = t.team_id
  GROUP BY t.group_letter, t.team_name) x
""", ("gm",)),
    "xg_calibration": ("""
SELECT floor(xg / 0.5) * 0.5 AS band, count(*) AS sides, avg(xg) AS mean_xg, avg(goals) AS mean_goals FROM (
  SELECT home_xg AS xg, home_score AS goals FROM latest_cur_matches WHERE status = 'Completed'
  UNION ALL SELECT away_xg, away_score FROM latest_cur_matches WHERE status = 'Completed') s
WHERE xg IS NOT NULL AND goals IS NOT NULL GROUP BY 1
""", ("latest_cur_matches",)),
    "event_counts_by_type": ("""
SELECT event_type, count(*) AS events FROM fact_match_events_current GROUP BY event_type
""", ("fact_match_events_current",)),
    "duplicate_event_report": ("""
SELECT event_id, count(*) AS copies, count(DISTINCT received_at) AS distinct_received,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM cur_match_events GROUP BY event_id HAVING count(*) > 1
""", ()),
    "late_event_report": ("""
SELECT match_id, count(*) FILTER (WHERE delay > 600) AS late_rows, max(delay) AS max_delay_seconds FROM (
  SELECT match_id, CAST(trunc((epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS delay
  FROM cur_match_events) e
GROUP BY match_id HAVING count(*) FILTER (WHERE delay > 600) > 0
""", ()),
    "score_goal_mismatch": ("""
SELECT * FROM (
  SELECT m.source, m.source_match_id, m.home_score, m.away_score,
         (SELECT count(*) FROM fact_goals g WHERE g.match_key = m.match_key AND g.team_key = m.home_team_key
            AND NOT (g.source = 'current' AND g.penalty)) AS home_goal_rows,
         (SELECT count(*) FROM fact_goals g WHERE g.match_key = m.match_key AND g.team_key = m.away_team_key
            AND NOT (g.source = 'current' AND g.penalty)) AS away_goal_rows
  FROM fact_matches m
  WHERE m.home_score IS NOT NULL AND m.away_score IS NOT NULL AND m.home_team_key IS NOT NULL
    AND m.away_team_key IS NOT NULL AND m.home_team_key <> m.away_team_key) x
WHERE home_goal_rows <> home_score OR away_goal_rows <> away_score
""", ("fact_matches", "fact_goals")),
    "conformance_check": ("""
SELECT a.source_name, a.canonical_name,
       a.source_name IN (SELECT team_name FROM dim_team) AS source_survives,
       a.canonical_name IN (SELECT team_name FROM dim_team) AS canonical_present
FROM aliases a
""", ("aliases", "dim_team")),
    "model_quality_report": ("""
SELECT metric, source, value FROM (
  SELECT 'matches' AS metric, s.source, (SELECT count(*) FROM fact_matches m WHERE m.source = s.source) AS value FROM src s
  UNION ALL SELECT 'matches_unresolved_team', s.source, (SELECT count(*) FROM fact_matches m WHERE m.source = s.source
      AND (m.home_team_key IS NULL OR m.away_team_key IS NULL)) FROM src s
  UNION ALL SELECT 'matches_without_venue', s.source, (SELECT count(*) FROM fact_matches m WHERE m.source = s.source
      AND m.venue_key IS NULL) FROM src s
  UNION ALL SELECT 'goals', s.source, (SELECT count(*) FROM fact_goals g WHERE g.source = s.source) FROM src s
  UNION ALL SELECT 'goals_without_player', s.source, (SELECT count(*) FROM fact_goals g WHERE g.source = s.source
      AND g.player_name IS NULL) FROM src s
  UNION ALL SELECT 'cards', s.source, (SELECT count(*) FROM fact_bookings b WHERE b.source = s.source) FROM src s
  UNION ALL SELECT 'events_without_player', 'current', (SELECT count(*) FROM fact_match_events_current
      WHERE player_key IS NULL)) x
""", ("src", "fact_matches", "fact_goals", "fact_bookings", "fact_match_events_current")),
    "team_cards_by_year": ("""
SELECT d.team_name, b.year, b.card_type, count(*) AS cards FROM bookings_with_year b
JOIN dim_team d ON d.team_key = b.team_key GROUP BY d.team_name, b.year, b.card_type
""", ("bookings_with_year", "dim_team")),
    "venue_goal_rates": ("""
SELECT v.stadium_name, v.city, count(*) AS matches, sum(m.home_score + m.away_score) AS goals,
       avg(m.home_score + m.away_score) AS goals_per_match, a.capacity, a.elevation_meters
FROM fact_matches m JOIN fact_matches_current_detail d ON d.match_key = m.match_key AND d.status = 'Completed'
JOIN dim_venue v ON v.venue_key = m.venue_key
LEFT JOIN dim_venue_current_attributes a ON a.venue_key = m.venue_key
WHERE m.source = 'current' GROUP BY v.venue_key, v.stadium_name, v.city, a.capacity, a.elevation_meters
""", ("fact_matches", "fact_matches_current_detail", "dim_venue", "dim_venue_current_attributes")),
}

REPORT_CTES["gm"] = ("""
SELECT m.* FROM latest_cur_matches m JOIN cur_stages s ON s.stage_id = m.stage_id
WHERE m.status = 'Completed' AND s.stage_name = 'Group Stage'
""", ("latest_cur_matches",))
REPORT_CTES["src"] = ("SELECT * FROM (VALUES ('historical'), ('current')) v(source)", ())


def query_sql(name: str) -> str:
    """Complete reference SQL of one report query."""
    select, needs = REPORT_SQL[name]
    return with_model(select.strip(), needs, REPORT_CTES)
