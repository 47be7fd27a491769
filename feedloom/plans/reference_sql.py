"""Reference SQL (DuckDB dialect) for the warehouse tables and feed reports.

Each constant states, in plain SQL over the landing tables registered as views
under their own names, what one job returns. The tests run both and compare
rows. The SQL reads JSON with DuckDB's own functions, typed leaf by leaf, so it
shares no code with the Spark jobs: a leaf of the wrong JSON type is null, a
usable call has status 200 and a JSON object body with a ``response`` array and
no errors.
"""

from __future__ import annotations

_USABLE_WHERE = """status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.response') = 'ARRAY'
      AND NOT coalesce((json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0)
                    OR (json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) > 0), false)"""


def _int(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') THEN json_extract({doc}, '{path}')::BIGINT END)"


def _str(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END)"


def _bool(doc: str, path: str) -> str:
    return f"(CASE WHEN json_type({doc}, '{path}') = 'BOOLEAN' THEN json_extract({doc}, '{path}')::BOOLEAN END)"


def _usable(table: str) -> str:
    return f"SELECT DISTINCT * FROM {table} WHERE {_USABLE_WHERE}"


_ENVELOPES = f"""
usable_league AS ({_usable('league_feed')}),
env AS (
  SELECT run_id, run_date, fetch_id AS env_fetch_id, fetched_at AS env_fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM usable_league)
  WHERE rn = 1
),
listing AS (
  SELECT run_id, run_date, env_fetched_at, unnest(l) AS e, generate_subscripts(l, 1) - 1 AS pos
  FROM (SELECT *, json_extract(body, '$.response')::JSON[] AS l FROM env)
)"""


def _requests(country: str | None) -> str:
    country_cond = "" if country is None else f"AND coalesce({_str('e', '$.country.name')} = '{country}', false)"
    return f"""
kept AS (
  SELECT run_id, run_date, env_fetched_at, pos, e FROM listing
  WHERE json_type(e, '$.seasons') = 'ARRAY' AND json_array_length(e, '$.seasons') > 0
    AND coalesce({_bool('e', '$.seasons[0].coverage.standings')}, false) {country_cond}
),
requests AS (
  SELECT run_id, run_date, env_fetched_at,
         CAST(row_number() OVER (PARTITION BY run_id ORDER BY pos) - 1 AS INTEGER) AS request_seq,
         {_int('e', '$.league.id')} AS league_id, CAST({_int('e', '$.seasons[0].year')} AS INTEGER) AS season
  FROM kept
)"""


def _chosen(table: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, league_id, season ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM ({_usable(table)}))
  WHERE rn = 1
)"""


COVERED_LEAGUE_REQUESTS_SQL = f"""
WITH {_ENVELOPES},{_requests('Argentina')}
SELECT run_id, request_seq, league_id AS league, season FROM requests
"""

COVERED_LEAGUE_FANOUT_SQL = f"""
WITH {_ENVELOPES},{_requests('Argentina')},{_chosen('team_feed', 'ct')},{_chosen('standing_feed', 'cs')}
SELECT r.run_id, r.request_seq, r.league_id, r.season, ct.fetch_id AS team_fetch_id, cs.fetch_id AS standing_fetch_id
FROM requests r
LEFT JOIN ct ON ct.run_id = r.run_id AND ct.league_id = r.league_id AND ct.season = r.season
LEFT JOIN cs ON cs.run_id = r.run_id AND cs.league_id = r.league_id AND cs.season = r.season
"""

LEAGUES_TABLE_SQL = f"""
WITH {_ENVELOPES}
SELECT run_id, CAST(pos AS INTEGER) AS entry_pos, {_int('e', '$.league.id')} AS idLeague,
       {_str('e', '$.league.name')} AS name, coalesce({_str('e', '$.country.code')}, 'WO') AS codeCountry,
       {_str('e', '$.league.logo')} AS logo, CAST({_int('e', '$.seasons[0].year')} AS INTEGER) AS season,
       {_str('e', '$.league.type')} AS type, {_str('e', '$.seasons[0].start')} AS startLeague,
       {_str('e', '$.seasons[0].end')} AS endLeague
FROM listing
WHERE json_type(e, '$.seasons') = 'ARRAY' AND json_array_length(e, '$.seasons') > 0
"""

COUNTRIES_TABLE_SQL = f"""
WITH {_ENVELOPES},
c AS (
  SELECT run_id, pos, {_str('e', '$.country.name')} AS name, {_str('e', '$.country.code')} AS code,
         {_str('e', '$.country.flag')} AS flag FROM listing
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, name ORDER BY pos) AS rn FROM c) WHERE rn = 1
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY name ASC NULLS LAST) AS idCountry, name,
       coalesce(code, 'WO') AS codeCountry, flag
FROM firsts
"""

_TEAM_ENTRIES = f"""
team_entries AS (
  SELECT r.run_id, r.request_seq, unnest(l) AS e, generate_subscripts(l, 1) - 1 AS entry_pos
  FROM requests r
  JOIN (SELECT *, json_extract(body, '$.response')::JSON[] AS l FROM ct) t
    ON t.run_id = r.run_id AND t.league_id = r.league_id AND t.season = r.season
)"""

TEAMS_TABLE_SQL = f"""
WITH {_ENVELOPES},{_requests('Argentina')},{_chosen('team_feed', 'ct')},{_TEAM_ENTRIES}
SELECT run_id, request_seq, CAST(entry_pos AS INTEGER) AS entry_pos, {_int('e', '$.team.id')} AS idTeam,
       {_str('e', '$.team.name')} AS name, {_str('e', '$.team.code')} AS teamCode,
       {_str('e', '$.team.country')} AS Country, CAST(coalesce({_int('e', '$.team.founded')}, 0) AS INTEGER) AS founded,
       {_str('e', '$.team.logo')} AS logo
FROM team_entries
WHERE json_type(e, '$.venue') = 'OBJECT'
"""

VENUES_TABLE_SQL = f"""
WITH {_ENVELOPES},{_requests('Argentina')},{_chosen('team_feed', 'ct')},{_TEAM_ENTRIES}
SELECT run_id, request_seq, CAST(entry_pos AS INTEGER) AS entry_pos, {_int('e', '$.team.id')} AS idTeam,
       {_int('e', '$.venue.id')} AS idVenue, {_str('e', '$.venue.name')} AS name,
       {_str('e', '$.venue.address')} AS address, {_str('e', '$.venue.city')} AS city,
       CAST({_int('e', '$.venue.capacity')} AS INTEGER) AS capacity, {_str('e', '$.venue.surface')} AS surface,
       {_str('e', '$.venue.image')} AS image
FROM team_entries
WHERE json_type(e, '$.venue') = 'OBJECT'
"""

_SIDE_COLUMNS = ",\n       ".join(
    f"CAST({_int('r', f'$.{side}.{field}')} AS INTEGER) AS {prefix}{name}"
    for prefix, side in [("Home", "home"), ("Away", "away"), ("Total", "all")]
    for name, field in [("Played", "played"), ("Wins", "win"), ("Draws", "draw"), ("Losts", "lose"),
                        ("GoalsFor", "goals.for"), ("GoalsAgainst", "goals.against")]
)


def _standings(country: str | None) -> str:
    return f"""
WITH {_ENVELOPES},{_requests(country)},{_chosen('standing_feed', 'cs')},
se AS (
  SELECT r.run_id, r.request_seq, unnest(l) AS e, generate_subscripts(l, 1) AS epos
  FROM requests r
  JOIN (SELECT *, json_extract(body, '$.response')::JSON[] AS l FROM cs) s
    ON s.run_id = r.run_id AND s.league_id = r.league_id AND s.season = r.season
),
sg AS (
  SELECT run_id, request_seq, epos, e, unnest(g) AS grp, generate_subscripts(g, 1) AS gpos
  FROM (SELECT *, CASE WHEN json_type(e, '$.league.standings') = 'ARRAY'
                       THEN json_extract(e, '$.league.standings')::JSON[] END AS g FROM se)
),
sr AS (
  SELECT run_id, request_seq, epos, gpos, e, unnest(rs) AS r, generate_subscripts(rs, 1) AS rpos
  FROM (SELECT *, CASE WHEN json_type(grp) = 'ARRAY' THEN grp::JSON[] END AS rs FROM sg)
)
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY request_seq, epos, gpos, rpos) AS idStanding,
       {_int('e', '$.league.id')} AS idLeague, CAST({_int('r', '$.rank')} AS INTEGER) AS rank,
       {_int('r', '$.team.id')} AS idTeam, CAST({_int('r', '$.points')} AS INTEGER) AS points,
       CAST({_int('r', '$.goalsDiff')} AS INTEGER) AS goalsDiff, {_str('r', '$.group')} AS groupLeague,
       {_SIDE_COLUMNS}
FROM sr
"""


STANDINGS_TABLE_SQL = _standings("Argentina")
STANDINGS_ALL_COUNTRIES_SQL = _standings(None)


def _usable_expr(table_alias: str = "") -> str:
    p = table_alias
    return f"""(CASE WHEN {p}status = 200 AND {p}body IS NOT NULL AND json_valid({p}body)
      THEN json_type({p}body) = 'OBJECT' AND coalesce(json_type({p}body, '$.response') = 'ARRAY', false)
       AND NOT coalesce((json_type({p}body, '$.errors') = 'ARRAY' AND json_array_length({p}body, '$.errors') > 0)
                     OR (json_type({p}body, '$.errors') = 'OBJECT' AND len(json_keys({p}body, '$.errors')) > 0), false)
      ELSE false END)"""


def _all_calls(tables=("league_feed", "team_feed", "standing_feed")) -> str:
    """Distinct calls of the named feeds with a usable flag, tagged with their table name."""
    parts = [f"SELECT DISTINCT '{t}' AS source, *, {_usable_expr()} AS usable FROM {t}" for t in tables]
    return "\nUNION ALL BY NAME\n".join(parts)


REPLAYED_LANDING_ROWS_SQL = """
SELECT source, fetch_id, count(*) AS copies FROM (
  SELECT 'league_feed' AS source, fetch_id FROM league_feed
  UNION ALL SELECT 'team_feed', fetch_id FROM team_feed
  UNION ALL SELECT 'standing_feed', fetch_id FROM standing_feed)
GROUP BY source, fetch_id HAVING count(*) > 1
"""

FETCH_STATUS_DAILY_SQL = f"""
WITH calls AS ({_all_calls()})
SELECT source, run_date, count(*) AS calls, count(*) FILTER (WHERE usable) AS ok,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS upstream_error,
       count(*) FILTER (WHERE status = 200 AND NOT usable) AS unusable_200,
       CAST(count(*) - count(*) FILTER (WHERE usable) AS DOUBLE) / count(*) AS error_rate
FROM calls GROUP BY source, run_date
"""

LATE_LANDING_REPORT_SQL = f"""
WITH calls AS ({_all_calls()}),
d AS (SELECT source, run_date, (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS h FROM calls)
SELECT source, run_date, count(*) AS late, CAST(max(h) AS DOUBLE) AS max_delay_hours
FROM d WHERE h > 24 GROUP BY source, run_date
"""

RESULTS_COUNT_MISMATCH_SQL = f"""
WITH calls AS ({_all_calls(("team_feed", "standing_feed"))}),
u AS (SELECT source, fetch_id, league_id, {_int('body', '$.results')} AS declared,
             CAST(json_array_length(body, '$.response') AS BIGINT) AS actual
      FROM calls WHERE usable)
SELECT * FROM u WHERE declared IS NULL OR declared <> actual
"""

LATEST_FETCH_PER_REQUEST_SQL = f"""
WITH calls AS ({_all_calls(("team_feed", "standing_feed"))}),
a AS (SELECT source, run_id, league_id, season, count(DISTINCT fetch_id) AS attempts
      FROM calls GROUP BY ALL),
p AS (SELECT * FROM (SELECT source, run_id, league_id, season, fetch_id, fetched_at,
        row_number() OVER (PARTITION BY source, run_id, league_id, season ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM calls WHERE usable) WHERE rn = 1)
SELECT p.source, p.run_id, p.league_id, p.season, p.fetch_id, p.fetched_at, a.attempts
FROM p JOIN a USING (source, run_id, league_id, season)
"""

UNFETCHED_REQUESTS_SQL = f"""
WITH fan AS ({COVERED_LEAGUE_FANOUT_SQL})
SELECT run_id, request_seq, league_id, season,
       CASE WHEN team_fetch_id IS NULL AND standing_fetch_id IS NULL THEN 'both'
            WHEN team_fetch_id IS NULL THEN 'teams' ELSE 'standings' END AS missing
FROM fan WHERE team_fetch_id IS NULL OR standing_fetch_id IS NULL
"""

DECLARED_TEAM_COUNT_SQL = f"""
WITH {_ENVELOPES},{_requests('Argentina')},{_chosen('team_feed', 'ct')},
per AS (
  SELECT r.run_id, coalesce({_int('ct.body', '$.results')}, 0) AS declared,
         coalesce(json_array_length(ct.body, '$.response'), 0) AS n
  FROM requests r JOIN ct ON ct.run_id = r.run_id AND ct.league_id = r.league_id AND ct.season = r.season
)
SELECT env.run_id, CAST(coalesce(sum(declared), 0) AS BIGINT) AS declared_teams,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS team_rows
FROM env LEFT JOIN per USING (run_id) GROUP BY env.run_id
"""

REQUEST_QUOTA_PLAN_SQL = f"""
WITH {_ENVELOPES},{_requests('Argentina')},
per AS (SELECT env.run_id, env.run_date, CAST(count(r.run_id) AS BIGINT) AS requests
        FROM env LEFT JOIN requests r USING (run_id) GROUP BY env.run_id, env.run_date)
SELECT run_id, run_date, requests, 1 + 2 * requests AS calls,
       sum(1 + 2 * requests) OVER (PARTITION BY run_date) <= 100 AS within_quota
FROM per
"""


def _current_standings(as_of: str | None = None) -> str:
    cond = "" if as_of is None else f"WHERE fetched_at <= TIMESTAMP '{as_of}'"
    return f"""
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM ({_usable('standing_feed')}) {cond})
  WHERE rn = 1
),
g0 AS (
  SELECT league_id, season, fetched_at, unnest(g) AS grp, generate_subscripts(g, 1) - 1 AS group_pos
  FROM (SELECT *, CASE WHEN json_type(body, '$.response[0].league.standings') = 'ARRAY'
                       THEN json_extract(body, '$.response[0].league.standings')::JSON[] END AS g FROM cur)
),
r0 AS (
  SELECT league_id, season, fetched_at, CAST(group_pos AS INTEGER) AS group_pos, unnest(rs) AS r,
         CAST(generate_subscripts(rs, 1) - 1 AS INTEGER) AS row_pos
  FROM (SELECT *, CASE WHEN json_type(grp) = 'ARRAY' THEN grp::JSON[] END AS rs FROM g0)
)"""


def _current_all_rows() -> str:
    return f"""{_current_standings()},
ce AS (SELECT league_id, season, unnest(json_extract(body, '$.response')::JSON[]) AS e FROM cur),
cg AS (SELECT league_id, season, unnest(g) AS grp
       FROM (SELECT *, CASE WHEN json_type(e, '$.league.standings') = 'ARRAY'
                            THEN json_extract(e, '$.league.standings')::JSON[] END AS g FROM ce)),
cr AS (SELECT league_id, season, unnest(rs) AS r
       FROM (SELECT *, CASE WHEN json_type(grp) = 'ARRAY' THEN grp::JSON[] END AS rs FROM cg))"""


LATEST_STANDINGS_PER_LEAGUE_SQL = f"""
WITH {_current_standings()}
SELECT league_id, season, fetched_at, group_pos, row_pos, {_str('r', '$.group')} AS groupLeague,
       CAST({_int('r', '$.rank')} AS INTEGER) AS rank, {_int('r', '$.team.id')} AS idTeam,
       CAST({_int('r', '$.points')} AS INTEGER) AS points, CAST({_int('r', '$.goalsDiff')} AS INTEGER) AS goalsDiff,
       CAST({_int('r', '$.all.played')} AS INTEGER) AS TotalPlayed,
       CAST({_int('r', '$.all.goals.for')} AS INTEGER) AS TotalGoalsFor,
       CAST({_int('r', '$.all.goals.against')} AS INTEGER) AS TotalGoalsAgainst
FROM r0
"""

STANDINGS_AS_OF_SQL = f"""
WITH {_current_standings('2024-04-15 00:00:00')}
SELECT league_id, season, fetched_at, group_pos, row_pos, {_str('r', '$.group')} AS groupLeague,
       CAST({_int('r', '$.rank')} AS INTEGER) AS rank, {_int('r', '$.team.id')} AS idTeam,
       CAST({_int('r', '$.points')} AS INTEGER) AS points
FROM r0
"""

TOP_SCORING_TEAMS_SQL = f"""
WITH {_current_all_rows()},
c AS (SELECT season, league_id AS idLeague, {_int('r', '$.team.id')} AS idTeam,
             CAST({_int('r', '$.all.goals.for')} AS INTEGER) AS goals_for FROM cr),
k AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY goals_for DESC, idTeam, idLeague) AS position
      FROM c WHERE idTeam IS NOT NULL AND goals_for IS NOT NULL)
SELECT season, CAST(position AS INTEGER) AS position, idLeague, idTeam, goals_for FROM k WHERE position <= 10
"""

HOME_AWAY_SPLIT_SQL = f"""
WITH {_current_all_rows()},
s AS (SELECT league_id, season, sum({_int('r', '$.home.played')}) AS hp, sum({_int('r', '$.home.win')}) AS hw,
             sum({_int('r', '$.away.played')}) AS ap, sum({_int('r', '$.away.win')}) AS aw
      FROM cr GROUP BY league_id, season)
SELECT cur.league_id, cur.season, CAST(hp AS BIGINT) AS home_played, CAST(hw AS BIGINT) AS home_wins,
       CAST(ap AS BIGINT) AS away_played, CAST(aw AS BIGINT) AS away_wins,
       CASE WHEN hp <> 0 THEN CAST(hw AS DOUBLE) / hp END AS home_win_rate,
       CASE WHEN ap <> 0 THEN CAST(aw AS DOUBLE) / ap END AS away_win_rate
FROM cur LEFT JOIN s USING (league_id, season)
"""

_SNAPSHOTS = f"""
st AS ({STANDINGS_TABLE_SQL}),
e AS (WITH {_ENVELOPES} SELECT run_id, run_date, env_fetched_at FROM env),
lr AS (SELECT run_id, run_date FROM (
         SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY env_fetched_at DESC, run_id DESC) AS rn FROM e)
       WHERE rn = 1),
snap AS (SELECT st.*, lr.run_date FROM st JOIN lr USING (run_id))"""

STANDINGS_RANK_CHANGES_SQL = f"""
WITH {_SNAPSHOTS},
daily AS (SELECT run_date, idLeague, groupLeague, idTeam, min(rank) AS rank FROM snap
          WHERE idTeam IS NOT NULL AND rank IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(run_date) OVER w AS prd, lag(rank) OVER w AS pr FROM daily
      WINDOW w AS (PARTITION BY idLeague, groupLeague, idTeam ORDER BY run_date))
SELECT idLeague, groupLeague, idTeam, run_date, prd AS prev_run_date, rank, pr AS prev_rank,
       CAST(pr - rank AS INTEGER) AS change
FROM p WHERE prd IS NOT NULL
"""

GROUP_LEADERS_DAILY_SQL = f"""
WITH {_SNAPSHOTS}
SELECT run_date, idLeague, groupLeague, idTeam, rank, points FROM (
  SELECT *, min(rank) OVER (PARTITION BY run_date, idLeague, groupLeague) AS m FROM snap WHERE rank IS NOT NULL)
WHERE rank = m
"""

STANDINGS_CONSISTENCY_CHECK_SQL = f"""
WITH st AS ({STANDINGS_TABLE_SQL}),
c AS (
  SELECT run_id, idStanding,
    NOT coalesce(HomePlayed = HomeWins + HomeDraws + HomeLosts, false)
      OR NOT coalesce(AwayPlayed = AwayWins + AwayDraws + AwayLosts, false)
      OR NOT coalesce(TotalPlayed = TotalWins + TotalDraws + TotalLosts, false) AS played_sum,
    NOT coalesce(TotalPlayed = HomePlayed + AwayPlayed, false) OR NOT coalesce(TotalWins = HomeWins + AwayWins, false)
      OR NOT coalesce(TotalDraws = HomeDraws + AwayDraws, false) OR NOT coalesce(TotalLosts = HomeLosts + AwayLosts, false)
      OR NOT coalesce(TotalGoalsFor = HomeGoalsFor + AwayGoalsFor, false)
      OR NOT coalesce(TotalGoalsAgainst = HomeGoalsAgainst + AwayGoalsAgainst, false) AS total_sum,
    NOT coalesce(goalsDiff = TotalGoalsFor - TotalGoalsAgainst, false) AS goals_diff,
    NOT coalesce(points = 3 * TotalWins + TotalDraws, false) AS points
  FROM st)
SELECT * FROM c WHERE played_sum OR total_sum OR goals_diff OR points
"""

ORPHAN_STANDING_TEAMS_SQL = f"""
WITH st AS ({STANDINGS_TABLE_SQL}), tt AS ({TEAMS_TABLE_SQL}), rq AS ({COVERED_LEAGUE_REQUESTS_SQL})
SELECT st.run_id, st.idStanding, st.idLeague, st.idTeam FROM st
WHERE NOT EXISTS (SELECT 1 FROM tt JOIN rq USING (run_id, request_seq)
                  WHERE tt.run_id = st.run_id AND rq.league = st.idLeague AND tt.idTeam = st.idTeam)
"""


_ALL_TEAM_ENTRIES = f"""
te AS (
  SELECT fetch_id, run_date, fetched_at, league_id, season, unnest(l) AS e, generate_subscripts(l, 1) - 1 AS pos
  FROM (SELECT *, json_extract(body, '$.response')::JSON[] AS l FROM ({_usable('team_feed')}))
)"""

_LATEST_LISTING = f"""
ll AS (SELECT body FROM ({_usable('league_feed')}) ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1),
le AS (SELECT unnest(l) AS e, generate_subscripts(l, 1) - 1 AS pos
       FROM (SELECT json_extract(body, '$.response')::JSON[] AS l FROM ll))"""

TEAM_LEAGUE_MEMBERSHIP_SQL = f"""
WITH {_ALL_TEAM_ENTRIES}
SELECT {_int('e', '$.team.id')} AS idTeam, league_id AS idLeague, season,
       min(run_date) AS first_seen, max(run_date) AS last_seen
FROM te WHERE {_int('e', '$.team.id')} IS NOT NULL GROUP BY ALL
"""

MULTI_LEAGUE_TEAMS_SQL = f"""
WITH m AS ({TEAM_LEAGUE_MEMBERSHIP_SQL})
SELECT idTeam, season, count(DISTINCT idLeague) AS leagues FROM m GROUP BY ALL HAVING count(DISTINCT idLeague) >= 2
"""

SHARED_VENUES_SQL = f"""
WITH {_ALL_TEAM_ENTRIES},
p AS (SELECT DISTINCT {_int('e', '$.venue.id')} AS idVenue, {_int('e', '$.team.id')} AS idTeam FROM te
      WHERE json_type(e, '$.venue') = 'OBJECT')
SELECT idVenue, count(*) AS teams FROM p WHERE idVenue IS NOT NULL AND idTeam IS NOT NULL
GROUP BY idVenue HAVING count(*) >= 2
"""

TEAMS_WITHOUT_VENUE_SQL = f"""
WITH {_ALL_TEAM_ENTRIES},
l AS (SELECT * FROM (
        SELECT *, {_int('e', '$.team.id')} AS idTeam,
               row_number() OVER (PARTITION BY {_int('e', '$.team.id')} ORDER BY fetched_at DESC, fetch_id DESC, pos)
                 AS rn
        FROM te WHERE {_int('e', '$.team.id')} IS NOT NULL)
      WHERE rn = 1)
SELECT idTeam, CASE WHEN coalesce(json_type(e, '$.venue'), 'NULL') = 'NULL' THEN 'null_object' ELSE 'null_id' END
         AS venue_state, fetched_at
FROM l WHERE coalesce(json_type(e, '$.venue'), 'NULL') <> 'OBJECT' OR {_int('e', '$.venue.id')} IS NULL
"""

VENUE_DIMENSION_DEDUP_SQL = f"""
WITH {_ALL_TEAM_ENTRIES},
l AS (SELECT * FROM (
        SELECT *, {_int('e', '$.venue.id')} AS idVenue,
               row_number() OVER (PARTITION BY {_int('e', '$.venue.id')} ORDER BY fetched_at DESC, fetch_id DESC, pos)
                 AS rn
        FROM te WHERE {_int('e', '$.venue.id')} IS NOT NULL)
      WHERE rn = 1)
SELECT idVenue, {_str('e', '$.venue.name')} AS name, {_str('e', '$.venue.address')} AS address,
       {_str('e', '$.venue.city')} AS city, CAST({_int('e', '$.venue.capacity')} AS INTEGER) AS capacity,
       {_str('e', '$.venue.surface')} AS surface, {_str('e', '$.venue.image')} AS image, fetched_at
FROM l
"""

TEAM_DIMENSION_DEDUP_SQL = f"""
WITH t AS ({TEAMS_TABLE_SQL})
SELECT run_id, idTeam, name, teamCode, Country, founded, logo, request_seq, entry_pos FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, idTeam ORDER BY request_seq, entry_pos) AS rn FROM t)
WHERE rn = 1
"""

TEAM_NAME_VARIANTS_SQL = f"""
WITH {_ALL_TEAM_ENTRIES},
n AS (SELECT DISTINCT {_int('e', '$.team.id')} AS idTeam, {_str('e', '$.team.name')} AS name FROM te)
SELECT idTeam, count(*) AS spellings, count(DISTINCT trim(lower(nfc_normalize(name)))) = 1 AS same_after_normalizing
FROM n WHERE idTeam IS NOT NULL AND name IS NOT NULL GROUP BY idTeam HAVING count(*) >= 2
"""

COUNTRY_LEAGUE_COUNTS_SQL = f"""
WITH {_LATEST_LISTING}
SELECT {_str('e', '$.country.name')} AS name,
       count(DISTINCT {_int('e', '$.league.id')}) AS leagues,
       count(DISTINCT CASE WHEN {_str('e', '$.league.type')} = 'Cup' THEN {_int('e', '$.league.id')} END) AS cups,
       count(DISTINCT CASE WHEN coalesce({_bool('e', '$.seasons[0].coverage.standings')}, false)
                           THEN {_int('e', '$.league.id')} END) AS covered
FROM le GROUP BY 1
"""

SEASON_COVERAGE_MATRIX_SQL = f"""
WITH {_LATEST_LISTING},
f AS (SELECT * FROM (SELECT *, {_int('e', '$.league.id')} AS idLeague,
                            row_number() OVER (PARTITION BY {_int('e', '$.league.id')} ORDER BY pos) AS rn FROM le)
      WHERE rn = 1),
s AS (SELECT idLeague, unnest(l) AS s, generate_subscripts(l, 1) - 1 AS position
      FROM (SELECT *, CASE WHEN json_type(e, '$.seasons') = 'ARRAY' THEN json_extract(e, '$.seasons')::JSON[] END AS l
            FROM f))
SELECT idLeague, CAST(position AS INTEGER) AS position, CAST({_int('s', '$.year')} AS INTEGER) AS season,
       {_bool('s', '$.coverage.standings')} AS standings_covered, {_bool('s', '$.current')} AS is_current,
       {_str('s', '$.start')} AS start, {_str('s', '$.end')} AS "end"
FROM s
"""

COUNTRY_NAME_VARIANTS_SQL = f"""
WITH ue AS (
  SELECT fetch_id, unnest(l) AS e, generate_subscripts(l, 1) AS pos
  FROM (SELECT *, json_extract(body, '$.response')::JSON[] AS l FROM ({_usable('league_feed')}))
),
n AS (SELECT {_str('e', '$.country.name')} AS name, count(DISTINCT (fetch_id, pos)) AS entries FROM ue
      WHERE {_str('e', '$.country.name')} IS NOT NULL GROUP BY 1)
SELECT trim(lower(nfc_normalize(name))) AS normal_name, count(*) AS variants, CAST(sum(entries) AS BIGINT) AS entries
FROM n GROUP BY 1 HAVING count(*) >= 2
"""


LEAGUE_HISTORY_SCD2_SQL = f"""
WITH lt AS ({LEAGUES_TABLE_SQL}),
e AS (WITH {_ENVELOPES} SELECT run_id, env_fetched_at FROM env),
f AS (SELECT lt.*, e.env_fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, idLeague ORDER BY entry_pos) AS rn FROM lt
        WHERE idLeague IS NOT NULL) lt JOIN e USING (run_id) WHERE rn = 1),
p AS (SELECT *, (name, codeCountry, logo, season, type, startLeague, endLeague) IS DISTINCT FROM
                lag((name, codeCountry, logo, season, type, startLeague, endLeague))
                  OVER (PARTITION BY idLeague ORDER BY env_fetched_at, run_id) AS starts
      FROM f),
s AS (SELECT * FROM p WHERE starts)
SELECT idLeague, env_fetched_at AS valid_from,
       lead(env_fetched_at) OVER (PARTITION BY idLeague ORDER BY env_fetched_at, run_id) AS valid_to,
       name, codeCountry, logo, season, type, startLeague, endLeague,
       lead(env_fetched_at) OVER (PARTITION BY idLeague ORDER BY env_fetched_at, run_id) IS NULL AS is_current
FROM s
"""

TEAM_HISTORY_SCD2_SQL = f"""
WITH {_ALL_TEAM_ENTRIES},
a AS (SELECT {_int('e', '$.team.id')} AS idTeam, fetched_at, fetch_id, pos, {_str('e', '$.team.name')} AS name,
             {_str('e', '$.team.code')} AS teamCode, {_str('e', '$.team.country')} AS Country,
             CAST({_int('e', '$.team.founded')} AS INTEGER) AS founded, {_str('e', '$.team.logo')} AS logo
      FROM te),
p AS (SELECT *, (name, teamCode, Country, founded, logo) IS DISTINCT FROM
                lag((name, teamCode, Country, founded, logo)) OVER (PARTITION BY idTeam ORDER BY fetched_at, fetch_id, pos)
                AS starts
      FROM a WHERE idTeam IS NOT NULL),
s AS (SELECT * FROM p WHERE starts)
SELECT idTeam, fetched_at AS valid_from, fetch_id AS from_fetch_id,
       lead(fetched_at) OVER (PARTITION BY idTeam ORDER BY fetched_at, fetch_id, pos) AS valid_to,
       name, teamCode, Country, founded, logo
FROM s
"""

FINAL_TEAMS_RECONCILIATION_SQL = f"""
WITH tt AS ({TEAMS_TABLE_SQL}),
e AS (WITH {_ENVELOPES} SELECT run_id FROM env ORDER BY env_fetched_at DESC, env_fetch_id DESC LIMIT 1),
st AS (SELECT idTeam, name, teamCode, logo, Country, founded FROM tt WHERE run_id IN (SELECT run_id FROM e)
       AND idTeam IS NOT NULL),
ft AS (SELECT idTeam, name, teamCode, logo, Country, founded FROM final_teams WHERE idTeam IS NOT NULL),
sc AS (SELECT idTeam, count(*) AS n FROM st GROUP BY 1),
fc AS (SELECT idTeam, count(*) AS n FROM ft GROUP BY 1),
dx AS (SELECT idTeam FROM (SELECT * FROM st EXCEPT SELECT * FROM ft)
       UNION SELECT idTeam FROM (SELECT * FROM ft EXCEPT SELECT * FROM st)),
ids AS (SELECT idTeam FROM sc UNION SELECT idTeam FROM fc)
SELECT ids.idTeam,
       CASE WHEN coalesce(fc.n, 0) = 0 THEN 'new' WHEN coalesce(sc.n, 0) = 0 THEN 'gone'
            WHEN ids.idTeam IN (SELECT idTeam FROM dx) THEN 'changed' ELSE 'same' END AS status,
       CAST(coalesce(sc.n, 0) AS BIGINT) AS staged_rows, CAST(coalesce(fc.n, 0) AS BIGINT) AS target_rows
FROM ids LEFT JOIN sc USING (idTeam) LEFT JOIN fc USING (idTeam)
"""


def _envelope_reason(t: str) -> str:
    return f"""CASE WHEN status <> 200 THEN 'status'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
       WHEN coalesce(json_type(body, '$.response'), '') <> 'ARRAY' THEN 'no_response'
       WHEN coalesce((json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0)
                  OR (json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) > 0), false)
         THEN 'errors' END"""


ENVELOPE_QUARANTINE_SQL = f"""
WITH c AS (
  SELECT DISTINCT 'league_feed' AS source, fetch_id, body, {_envelope_reason('league_feed')} AS r FROM league_feed
  UNION ALL SELECT DISTINCT 'team_feed', fetch_id, body, {_envelope_reason('team_feed')} FROM team_feed
  UNION ALL SELECT DISTINCT 'standing_feed', fetch_id, body, {_envelope_reason('standing_feed')} FROM standing_feed
),
ent AS (
  SELECT source, fetch_id, unnest(l) AS e, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS entry_pos
  FROM (SELECT *, json_extract(body, '$.response')::JSON[] AS l FROM c WHERE r IS NULL AND source <> 'standing_feed')
),
er AS (
  SELECT source, fetch_id, entry_pos,
    CASE WHEN source = 'league_feed' AND (coalesce(json_type(e, '$.seasons'), '') <> 'ARRAY'
                                          OR json_array_length(e, '$.seasons') = 0) THEN 'no_season'
         WHEN source = 'team_feed' AND coalesce(json_type(e, '$.venue'), 'NULL') = 'NULL' THEN 'null_venue'
         WHEN source = 'team_feed' AND json_type(e, '$.team.founded') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
           THEN 'bad_type' END AS reason
  FROM ent
)
SELECT source, fetch_id, CAST(NULL AS INTEGER) AS entry_pos, r AS reason FROM c WHERE r IS NOT NULL
UNION ALL
SELECT source, fetch_id, entry_pos, reason FROM er WHERE reason IS NOT NULL
"""

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"

ABSENT_VS_NULL_FIELDS_SQL = f"""
WITH {_ALL_TEAM_ENTRIES},
paths AS (SELECT * FROM (VALUES
  ('team.id', 'n'), ('team.name', 's'), ('team.code', 's'), ('team.country', 's'), ('team.founded', 'n'),
  ('team.logo', 's'), ('venue.id', 'n'), ('venue.name', 's'), ('venue.address', 's'), ('venue.city', 's'),
  ('venue.capacity', 'n'), ('venue.surface', 's'), ('venue.image', 's')) AS p(path, kind)),
t AS (SELECT p.path, p.kind, json_type(te.e, '$.' || p.path) AS jt FROM te CROSS JOIN paths p)
SELECT path, count(*) FILTER (WHERE jt IS NULL) AS absent, count(*) FILTER (WHERE jt = 'NULL') AS null_count,
       count(*) FILTER (WHERE jt IS NOT NULL AND jt <> 'NULL'
                        AND ((kind = 'n' AND jt NOT IN {_NUMBER_TYPES}) OR (kind = 's' AND jt <> 'VARCHAR')))
         AS wrong_type
FROM t GROUP BY path
"""


_LATEST_RUN = f"""lrun AS (WITH {_ENVELOPES} SELECT run_id FROM env ORDER BY env_fetched_at DESC, env_fetch_id DESC LIMIT 1)"""

TEAM_KEY_UPSERT_SQL = f"""
WITH tt AS ({TEAMS_TABLE_SQL}), {_LATEST_RUN},
stg AS (SELECT idTeam, name, teamCode, logo, Country, founded FROM tt WHERE run_id IN (SELECT run_id FROM lrun))
SELECT idTeam, name, teamCode, logo, Country, founded, false AS from_staging FROM final_teams
WHERE idTeam IS NULL OR idTeam NOT IN (SELECT idTeam FROM stg WHERE idTeam IS NOT NULL)
UNION ALL
SELECT *, true FROM stg
"""

VENUE_UPSERT_ATOMIC_SQL = f"""
WITH vt AS ({VENUES_TABLE_SQL}), {_LATEST_RUN},
stg AS (SELECT idVenue, idTeam, name, address, city, capacity, surface, image FROM vt
        WHERE run_id IN (SELECT run_id FROM lrun) AND idVenue IS NOT NULL)
SELECT idVenue, idTeam, name, address, city, capacity, surface, image, false AS from_staging FROM final_venues
WHERE idVenue IS NULL OR idVenue NOT IN (SELECT idVenue FROM stg)
UNION ALL
SELECT *, true FROM stg
"""

COUNTRY_UPSERT_KEEP_IDS_SQL = f"""
WITH ct AS ({COUNTRIES_TABLE_SQL}), {_LATEST_RUN},
stg AS (SELECT name, codeCountry, flag FROM ct WHERE run_id IN (SELECT run_id FROM lrun)),
found AS (SELECT name, min(idCountry) AS idCountry FROM final_countrys WHERE name IS NOT NULL GROUP BY name),
top AS (SELECT coalesce(max(idCountry), 0) AS m FROM final_countrys),
new AS (SELECT s.* FROM stg s WHERE s.name IS NULL OR s.name NOT IN (SELECT name FROM found))
SELECT idCountry, name, codeCountry, flag FROM final_countrys
WHERE name IS NULL OR name NOT IN (SELECT name FROM stg WHERE name IS NOT NULL)
UNION ALL
SELECT f.idCountry, s.name, s.codeCountry, s.flag FROM stg s JOIN found f USING (name)
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY name ASC NULLS LAST), name, codeCountry, flag FROM new
"""


def _audit_rows(table: str, key: str, not_null: list[str], lengths: dict[str, int]) -> str:
    parts = [f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", 'not_null' AS \"check\", "
             f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}" for c in [key, *not_null]]
    parts += [f"SELECT '{table}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) FROM {table}"
              for c, n in lengths.items()]
    parts.append(f"SELECT '{table}', '{key}', 'unique', count(*) FROM (SELECT {key} FROM {table} "
                 f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
    return "\nUNION ALL ".join(parts)


CONTRACT_AUDIT_SQL = "\nUNION ALL ".join([
    _audit_rows("final_leagues", "idLeague", [], {"name": 255, "codeCountry": 3, "logo": 1000, "type": 100,
                                                  "startLeague": 20, "endLeague": 20}),
    _audit_rows("final_teams", "idTeam", [], {"name": 255, "teamCode": 5, "logo": 1000, "Country": 255}),
    _audit_rows("final_venues", "idVenue", ["idTeam"], {"name": 255, "address": 255, "city": 255, "surface": 25,
                                                        "image": 1000}),
    _audit_rows("final_countrys", "idCountry", [], {"codeCountry": 3, "name": 255, "flag": 1000}),
])

BUCKETED_STANDINGS_WRITE_SQL = STANDINGS_TABLE_SQL

STANDINGS_SNAPSHOT_REFRESH_SQL = f"""
WITH {_SNAPSHOTS}
SELECT * FROM snap
"""


RUN_SUMMARY_SQL = f"""
WITH e AS (WITH {_ENVELOPES} SELECT run_id, run_date FROM env),
fan AS ({COVERED_LEAGUE_FANOUT_SQL}),
r AS (SELECT run_id, count(*) AS requests, count(team_fetch_id) AS team_bodies,
             count(standing_fetch_id) AS standing_bodies FROM fan GROUP BY run_id),
l AS (SELECT run_id, count(*) AS n FROM ({LEAGUES_TABLE_SQL}) GROUP BY run_id),
t AS (SELECT run_id, count(*) AS n FROM ({TEAMS_TABLE_SQL}) GROUP BY run_id),
v AS (SELECT run_id, count(*) AS n FROM ({VENUES_TABLE_SQL}) GROUP BY run_id),
c AS (SELECT run_id, count(*) AS n FROM ({COUNTRIES_TABLE_SQL}) GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n FROM ({STANDINGS_TABLE_SQL}) GROUP BY run_id)
SELECT e.run_id, e.run_date,
       CAST(coalesce(r.requests, 0) AS BIGINT) AS requests, CAST(coalesce(r.team_bodies, 0) AS BIGINT) AS team_bodies,
       CAST(coalesce(r.standing_bodies, 0) AS BIGINT) AS standing_bodies,
       CAST(coalesce(l.n, 0) AS BIGINT) AS leagues, CAST(coalesce(t.n, 0) AS BIGINT) AS teams,
       CAST(coalesce(v.n, 0) AS BIGINT) AS venues, CAST(coalesce(c.n, 0) AS BIGINT) AS countrys,
       CAST(coalesce(s.n, 0) AS BIGINT) AS standings
FROM e LEFT JOIN r USING (run_id) LEFT JOIN l USING (run_id) LEFT JOIN t USING (run_id)
     LEFT JOIN v USING (run_id) LEFT JOIN c USING (run_id) LEFT JOIN s USING (run_id)
"""

_TABLE_NAMES = ("leagues", "teams", "venues", "countrys", "standings")


def _unpivot_counts(source: str, count_col: str, keep_run: bool) -> str:
    run = "run_id, " if keep_run else ""
    return "\nUNION ALL ".join(f"SELECT {run}'{t}' AS \"table\", {t} AS {count_col} FROM {source}" for t in _TABLE_NAMES)


DAILY_APPEND_LOAD_SQL = f"""
WITH rs AS ({RUN_SUMMARY_SQL})
{_unpivot_counts('rs', 'rows_appended', True)}
"""

FULL_REFRESH_LOAD_SQL = f"""
WITH rs AS ({RUN_SUMMARY_SQL}),
latest AS (SELECT rs.* FROM rs WHERE run_id IN (
  WITH {_ENVELOPES} SELECT run_id FROM env ORDER BY env_fetched_at DESC, env_fetch_id DESC LIMIT 1))
{_unpivot_counts('latest', 'rows', False)}
"""

JDBC_WAREHOUSE_APPEND_SQL = f"""
WITH rs AS ({RUN_SUMMARY_SQL}),
tot AS (SELECT {', '.join(f'CAST(sum({t}) AS BIGINT) AS {t}' for t in _TABLE_NAMES)} FROM rs)
{_unpivot_counts('tot', 'rows', False)}
"""


CALL_RATE_PER_MINUTE_SQL = f"""
WITH calls AS ({_all_calls()})
SELECT run_id, date_trunc('minute', fetched_at) AS minute_start, count(*) AS calls, count(*) > 10 AS over_limit
FROM calls GROUP BY ALL
"""

RUN_LATENCY_REPORT_SQL = f"""
WITH calls AS ({_all_calls()})
SELECT run_id, count(*) AS calls, min(fetched_at) AS first_call_at, max(fetched_at) AS last_call_at,
       max(landed_at) AS last_landed_at,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 > 24) AS late_calls
FROM calls GROUP BY run_id
"""


VENUE_HISTORY_SCD2_SQL = f"""
WITH {_ALL_TEAM_ENTRIES},
a AS (SELECT {_int('e', '$.venue.id')} AS idVenue, fetched_at, fetch_id, pos, {_str('e', '$.venue.name')} AS name,
             {_str('e', '$.venue.address')} AS address, {_str('e', '$.venue.city')} AS city,
             CAST({_int('e', '$.venue.capacity')} AS INTEGER) AS capacity, {_str('e', '$.venue.surface')} AS surface,
             {_str('e', '$.venue.image')} AS image
      FROM te WHERE json_type(e, '$.venue') = 'OBJECT'),
p AS (SELECT *, (name, address, city, capacity, surface, image) IS DISTINCT FROM
                lag((name, address, city, capacity, surface, image))
                  OVER (PARTITION BY idVenue ORDER BY fetched_at, fetch_id, pos) AS starts
      FROM a WHERE idVenue IS NOT NULL),
s AS (SELECT * FROM p WHERE starts)
SELECT idVenue, fetched_at AS valid_from, fetch_id AS from_fetch_id,
       lead(fetched_at) OVER (PARTITION BY idVenue ORDER BY fetched_at, fetch_id, pos) AS valid_to,
       name, address, city, capacity, surface, image
FROM s
"""


TEAM_POINTS_PROGRESSION_SQL = f"""
WITH {_ENVELOPES},{_requests('Argentina')},{_chosen('standing_feed', 'cs')},
lr AS (SELECT run_id FROM (
         SELECT run_id, row_number() OVER (PARTITION BY run_date ORDER BY env_fetched_at DESC, run_id DESC) AS rn
         FROM env) WHERE rn = 1),
se AS (
  SELECT r.run_id, r.run_date, r.season, r.request_seq, unnest(l) AS e, generate_subscripts(l, 1) AS epos
  FROM requests r
  JOIN (SELECT *, json_extract(body, '$.response')::JSON[] AS l FROM cs) s
    ON s.run_id = r.run_id AND s.league_id = r.league_id AND s.season = r.season
  WHERE r.run_id IN (SELECT run_id FROM lr)
),
sg AS (
  SELECT run_id, run_date, season, request_seq, epos, e, unnest(g) AS grp, generate_subscripts(g, 1) AS gpos
  FROM (SELECT *, CASE WHEN json_type(e, '$.league.standings') = 'ARRAY'
                       THEN json_extract(e, '$.league.standings')::JSON[] END AS g FROM se)
),
sr AS (
  SELECT run_id, run_date, season, request_seq, epos, gpos, e, unnest(rs) AS r, generate_subscripts(rs, 1) AS rpos
  FROM (SELECT *, CASE WHEN json_type(grp) = 'ARRAY' THEN grp::JSON[] END AS rs FROM sg)
),
t AS (
  SELECT {_int('r', '$.team.id')} AS idTeam, {_int('e', '$.league.id')} AS idLeague, season, run_date,
         CAST({_int('r', '$.rank')} AS INTEGER) AS rank, CAST({_int('r', '$.points')} AS INTEGER) AS points,
         row_number() OVER (PARTITION BY {_int('r', '$.team.id')}, {_int('e', '$.league.id')}, season, run_date
                            ORDER BY run_id, request_seq, epos, gpos, rpos) AS rn
  FROM sr
)
SELECT idTeam, idLeague, season, run_date, rank, points,
       CAST(points - lag(points) OVER (PARTITION BY idTeam, idLeague, season ORDER BY run_date) AS INTEGER)
         AS points_change
FROM t WHERE rn = 1 AND idTeam IS NOT NULL AND idLeague IS NOT NULL
"""


LEAGUE_TABLE_COMPLETENESS_SQL = f"""
WITH tt AS ({TEAMS_TABLE_SQL}), rq AS ({COVERED_LEAGUE_REQUESTS_SQL}),
st AS (
  WITH {_ENVELOPES},{_requests('Argentina')},{_chosen('standing_feed', 'cs')},
  se AS (SELECT r.run_id, r.league_id, r.season, unnest(json_extract(s.body, '$.response')::JSON[]) AS e
         FROM requests r JOIN cs s ON s.run_id = r.run_id AND s.league_id = r.league_id AND s.season = r.season),
  sg AS (SELECT run_id, league_id, season, unnest(g) AS grp
         FROM (SELECT *, CASE WHEN json_type(e, '$.league.standings') = 'ARRAY'
                              THEN json_extract(e, '$.league.standings')::JSON[] END AS g FROM se)),
  sr AS (SELECT run_id, league_id, season, unnest(rs) AS r
         FROM (SELECT *, CASE WHEN json_type(grp) = 'ARRAY' THEN grp::JSON[] END AS rs FROM sg))
  SELECT DISTINCT run_id, league_id, season, {_int('r', '$.team.id')} AS idTeam FROM sr
  WHERE {_int('r', '$.team.id')} IS NOT NULL),
reg AS (SELECT DISTINCT tt.run_id, rq.league AS league_id, rq.season, tt.idTeam FROM tt
        JOIN rq USING (run_id, request_seq) WHERE tt.idTeam IS NOT NULL),
keys AS (SELECT DISTINCT run_id, league AS league_id, season FROM rq),
c AS (SELECT k.run_id, k.league_id, k.season,
             (SELECT count(*) FROM reg WHERE reg.run_id = k.run_id AND reg.league_id = k.league_id
                AND reg.season = k.season) AS registered_teams,
             (SELECT count(*) FROM st WHERE st.run_id = k.run_id AND st.league_id = k.league_id
                AND st.season = k.season) AS standings_teams,
             (SELECT count(*) FROM reg WHERE reg.run_id = k.run_id AND reg.league_id = k.league_id
                AND reg.season = k.season AND NOT EXISTS (
                  SELECT 1 FROM st WHERE st.run_id = reg.run_id AND st.league_id = reg.league_id
                    AND st.season = reg.season AND st.idTeam = reg.idTeam)) AS missing_in_standings
      FROM keys k)
SELECT run_id, league_id, season, CAST(registered_teams AS BIGINT) AS registered_teams,
       CAST(standings_teams AS BIGINT) AS standings_teams, CAST(missing_in_standings AS BIGINT) AS missing_in_standings,
       missing_in_standings > 0 AS incomplete
FROM c
"""
