"""Standings analytics: current tables, point-in-time tables, daily snapshots and their movements.

"Current" standings of a league and season are the rows of its latest usable
standings body, from any daily run or live poll. A daily snapshot is the
standings table of the last daily run of each run date. Picking a body is an
aggregate (``max_by``) that reduces a league polled every few minutes to one
candidate per task before any shuffle; flattening happens after the pick, so
only chosen bodies are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.latest import earliest_by, latest_by
from feedloom.operators.sequence import versions
from feedloom.plans import tables as T
from feedloom.plans.dimensions import latest_listing
from feedloom.plans.requests import DEFAULT_COUNTRY, answers, league_envelopes, requests_of
from feedloom.sources.landing import ORDER, latest_calls, read_feed, with_entries

DEFAULT_AS_OF = "2024-04-15 00:00:00"
TOP_N = 10
LEAGUE_KEYS = ["league_id", "season"]


def current_bodies(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Per (league_id, season): the latest usable standings body (optionally not after ``as_of``).

    Columns: league_id, season, fetch_id, fetched_at, entries.
    """
    where = None if as_of is None else F.col("fetched_at") <= F.to_timestamp_ntz(F.lit(as_of))
    latest = latest_calls(spark, base, "standing_feed", LEAGUE_KEYS, where)
    return with_entries(spark, base, "standing_feed", latest, where).drop("run_date", "results")


def first_entry_rows(bodies: DataFrame) -> DataFrame:
    """Rows of the first response entry of each body with their group and row positions."""
    groups = bodies.select(*LEAGUE_KEYS, "fetched_at",
                           F.posexplode(F.get(F.col("entries"), 0)["league"]["standings"]).alias("group_pos", "g"))
    return groups.select(*LEAGUE_KEYS, "fetched_at", F.col("group_pos").cast("int").alias("group_pos"),
                         F.posexplode("g").alias("row_pos", "r")).withColumn("row_pos", F.col("row_pos").cast("int"))


def latest_standings_per_league(spark: SparkSession, base: str) -> DataFrame:
    """Current standings of every league and season, live polls included."""
    rows = first_entry_rows(current_bodies(spark, base))
    return rows.select(
        *LEAGUE_KEYS, "fetched_at", "group_pos", "row_pos",
        F.col("r.group").alias("groupLeague"), F.col("r.rank").alias("rank"), F.col("r.team.id").alias("idTeam"),
        F.col("r.points").alias("points"), F.col("r.goalsDiff").alias("goalsDiff"),
        F.col("r.all.played").alias("TotalPlayed"), F.col("r.all.goals.for").alias("TotalGoalsFor"),
        F.col("r.all.goals.against").alias("TotalGoalsAgainst"))


def standings_as_of(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Standings of every league and season as they stood at ``as_of`` (latest body not after it)."""
    rows = first_entry_rows(current_bodies(spark, base, as_of))
    return rows.select(
        *LEAGUE_KEYS, "fetched_at", "group_pos", "row_pos",
        F.col("r.group").alias("groupLeague"), F.col("r.rank").alias("rank"), F.col("r.team.id").alias("idTeam"),
        F.col("r.points").alias("points"))


def _all_current_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every row of every group of every entry of each league's current body."""
    bodies = current_bodies(spark, base)
    return bodies.select(*LEAGUE_KEYS, F.explode(T.flat_standing_rows(F.col("entries"))).alias("s"))


def top_scoring_teams(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    """Top ``n`` teams per season by goals scored in the current standings of every league.

    The rank filter lets Spark keep a per-task top ``n`` of each season before
    the shuffle (window group limit), so a season holding most rows never
    reaches one task whole.
    """
    cand = _all_current_rows(spark, base).select(
        "season", F.col("league_id").alias("idLeague"), F.col("s.r.team.id").alias("idTeam"),
        F.col("s.r.all.goals.for").alias("goals_for"),
    ).where(F.col("idTeam").isNotNull() & F.col("goals_for").isNotNull())
    w = Window.partitionBy("season").orderBy(F.col("goals_for").desc(), "idTeam", "idLeague")
    return cand.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n).select(
        "season", F.col("position").cast("int").alias("position"), "idLeague", "idTeam", "goals_for")


def home_away_split(spark: SparkSession, base: str) -> DataFrame:
    """Home against away played and won per league and season, with win rates, from current standings."""
    rows = _all_current_rows(spark, base)
    out = rows.groupBy(*LEAGUE_KEYS).agg(
        F.sum("s.r.home.played").cast("bigint").alias("home_played"),
        F.sum("s.r.home.win").cast("bigint").alias("home_wins"),
        F.sum("s.r.away.played").cast("bigint").alias("away_played"),
        F.sum("s.r.away.win").cast("bigint").alias("away_wins"),
    )

    def rate(wins: str, played: str) -> Column:
        return F.when(F.col(played) != 0, F.col(wins).cast("double") / F.col(played))

    # a league whose current body has no rows still gets its row, with null sums
    keys = current_bodies(spark, base).select(*LEAGUE_KEYS)
    out = keys.join(out, LEAGUE_KEYS, "left")
    return out.select(*LEAGUE_KEYS, "home_played", "home_wins", "away_played", "away_wins",
                      rate("home_wins", "home_played").alias("home_win_rate"),
                      rate("away_wins", "away_played").alias("away_win_rate"))


def _numbered_polls(spark: SparkSession, base: str) -> DataFrame:
    """Usable standings calls (one row per fetch_id) numbered by body version per (league_id, season).

    Each call's ``response`` is reduced to a digest of its canonical JSON (a
    variant prints object keys in sorted order and without spacing), so equal
    arrays compare equal whatever their key order. Versions are runs of equal
    digests in (fetched_at, fetch_id) order, found per (league, hour) with a
    small carry between hours (see :mod:`feedloom.operators.sequence`).
    """
    feed = read_feed(spark, base, "standing_feed").where("usable")
    canonical = F.to_json(F.try_variant_get(F.try_parse_json("body"), "$.response", "variant"))
    digests = feed.select(*LEAGUE_KEYS, "fetch_id", "fetched_at", F.sha2(canonical, 256).alias("digest"))
    digests = digests.dropDuplicates(["fetch_id"])
    return versions(digests, LEAGUE_KEYS, ORDER, ["digest"], F.date_trunc("hour", "fetched_at"))


def standings_body_versions(spark: SparkSession, base: str) -> DataFrame:
    """Collapse repeated standings polls into the distinct versions each league went through."""
    numbered = _numbered_polls(spark, base)
    return numbered.groupBy(*LEAGUE_KEYS, "version").agg(
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("polls"),
    ).drop("version")


def standings_row_changes(spark: SparkSession, base: str) -> DataFrame:
    """Standings rows that changed from one body version to the next, per league and season.

    Rows are those of the first response entry of each version's first call,
    keyed by group name (null-safe) and team id (rows without a team are left
    out; a team listed twice in a group counts by its first row). A row changes
    when its rank, points or played count differ (null-safely) or when it
    appears or disappears. Versions are joined on their number, so a league
    with many versions spreads over many join keys.
    """
    numbered = _numbered_polls(spark, base)
    starts = numbered.where("starts").select(*LEAGUE_KEYS, "version", "fetch_id", "fetched_at")
    bodies = read_feed(spark, base, "standing_feed").where("usable").select(
        "fetch_id", F.col("env.response").alias("entries")).dropDuplicates(["fetch_id"])
    firsts = starts.join(bodies, "fetch_id").select(*LEAGUE_KEYS, "version", "fetched_at", "entries")
    groups = firsts.select(*LEAGUE_KEYS, "version", "fetched_at",
                           F.posexplode(F.get(F.col("entries"), 0)["league"]["standings"]).alias("gpos", "g"))
    rows = groups.select(*LEAGUE_KEYS, "version", "fetched_at", "gpos", F.posexplode("g").alias("rpos", "r"))
    rows = rows.select(*LEAGUE_KEYS, "version", "gpos", "rpos", F.col("r.group").alias("groupLeague"),
                       F.col("r.team.id").alias("idTeam"), F.col("r.rank").alias("rank"),
                       F.col("r.points").alias("points"), F.col("r.all.played").alias("played")
                       ).where(F.col("idTeam").isNotNull())
    rows = earliest_by(rows, [*LEAGUE_KEYS, "version", "groupLeague", "idTeam"], ["gpos", "rpos"],
                       ["rank", "points", "played"])
    cur = rows.alias("c")
    prev = rows.withColumn("version", F.col("version") + 1).alias("p")
    cond = [F.col(f"c.{k}") == F.col(f"p.{k}") for k in [*LEAGUE_KEYS, "version", "idTeam"]]
    cond.append(F.col("c.groupLeague").eqNullSafe(F.col("p.groupLeague")))
    joined = cur.join(prev, cond, "full_outer").select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"p.{k}")).alias(k)
          for k in [*LEAGUE_KEYS, "version", "groupLeague", "idTeam"]],
        F.col("c.version").isNotNull().alias("in_cur"), F.col("p.version").isNotNull().alias("in_prev"),
        F.col("p.rank").alias("prev_rank"), F.col("c.rank").alias("rank"),
        F.col("p.points").alias("prev_points"), F.col("c.points").alias("points"),
        F.col("p.played").alias("prev_played"), F.col("c.played").alias("played"))
    last = starts.groupBy(*LEAGUE_KEYS).agg(F.max("version").alias("last"))
    compared = joined.join(last, LEAGUE_KEYS).where((F.col("version") > 1) & (F.col("version") <= F.col("last")))
    diff = (~F.col("in_cur") | ~F.col("in_prev") | ~F.col("rank").eqNullSafe(F.col("prev_rank"))
            | ~F.col("points").eqNullSafe(F.col("prev_points")) | ~F.col("played").eqNullSafe(F.col("prev_played")))
    times = starts.select(*LEAGUE_KEYS, "version", "fetched_at")
    prev_times = starts.select(*LEAGUE_KEYS, (F.col("version") + 1).alias("version"),
                               F.col("fetched_at").alias("prev_fetched_at"))
    out = compared.where(diff).join(times, [*LEAGUE_KEYS, "version"]).join(prev_times, [*LEAGUE_KEYS, "version"])
    return out.select(*LEAGUE_KEYS, "fetched_at", "prev_fetched_at", "groupLeague", "idTeam",
                      "prev_rank", "rank", "prev_points", "points")


# ---------------------------------------------------------------- daily snapshots

def last_daily_runs(envelopes: DataFrame) -> DataFrame:
    """Per run date, the run whose league envelope came last (then larger run_id): run_id, run_date."""
    return latest_by(envelopes, ["run_date"], ["env_fetched_at", "run_id"], ["run_id"])


def daily_snapshots(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Standings-table rows of the last daily run of each run date, with that run_date."""
    env = league_envelopes(spark, base)
    runs = last_daily_runs(env)
    req = requests_of(env.join(runs.select("run_id"), "run_id", "left_semi"), country)
    rows = T.standings_from(answers(spark, base, "standing_feed", req))
    return rows.join(runs, "run_id")


def standings_rank_changes(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Day-over-day rank movement per (league, group, team); ``change`` > 0 means the team moved up.

    Each key has at most one row per run date, so the per-key window is bounded
    by the number of days.
    """
    snap = daily_snapshots(spark, base, country).where(F.col("idTeam").isNotNull() & F.col("rank").isNotNull())
    keys = ["idLeague", "groupLeague", "idTeam"]
    daily = snap.groupBy("run_date", *keys).agg(F.min("rank").alias("rank"))
    w = Window.partitionBy(*keys).orderBy("run_date")
    prev = daily.withColumn("prev", F.lag(F.struct("run_date", "rank")).over(w))
    return prev.where(F.col("prev").isNotNull()).select(
        *keys, "run_date", F.col("prev.run_date").alias("prev_run_date"), "rank",
        F.col("prev.rank").alias("prev_rank"), (F.col("prev.rank") - F.col("rank")).cast("int").alias("change"))


def group_leaders_daily(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Leaders (smallest non-null rank, ties kept) of every league group on every run date."""
    snap = daily_snapshots(spark, base, country).where(F.col("rank").isNotNull())
    # a group holds the teams of one league group on one date, so the window is small
    w = Window.partitionBy("run_date", "idLeague", "groupLeague")
    leaders = snap.withColumn("best", F.min("rank").over(w)).where(F.col("rank") == F.col("best"))
    return leaders.select("run_date", "idLeague", "groupLeague", "idTeam", "rank", "points")


def standings_consistency_check(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Standings rows whose counts disagree with each other; values are reported, never changed.

    A comparison involving a null counts as a failure.
    """
    rows = T.standings_table(spark, base, country)

    def differs(a: Column, b: Column) -> Column:
        return ~F.coalesce(a == b, F.lit(False))

    sides = ["Home", "Away", "Total"]
    played_sum = F.lit(False)
    for p in sides:
        played_sum = played_sum | differs(F.col(f"{p}Played"),
                                          F.col(f"{p}Wins") + F.col(f"{p}Draws") + F.col(f"{p}Losts"))
    total_sum = F.lit(False)
    for m in ["Played", "Wins", "Draws", "Losts", "GoalsFor", "GoalsAgainst"]:
        total_sum = total_sum | differs(F.col(f"Total{m}"), F.col(f"Home{m}") + F.col(f"Away{m}"))
    goals_diff = differs(F.col("goalsDiff"), F.col("TotalGoalsFor") - F.col("TotalGoalsAgainst"))
    points = differs(F.col("points"), 3 * F.col("TotalWins") + F.col("TotalDraws"))
    out = rows.select("run_id", "idStanding", played_sum.alias("played_sum"), total_sum.alias("total_sum"),
                      goals_diff.alias("goals_diff"), points.alias("points"))
    return out.where(F.col("played_sum") | F.col("total_sum") | F.col("goals_diff") | F.col("points"))


def orphan_standing_teams(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Standings rows whose team is null or missing from the teams delivered for that league in that run."""
    env = league_envelopes(spark, base)
    req = requests_of(env, country)
    stand = T.standings_from(answers(spark, base, "standing_feed", req))
    entries = T.team_entries(answers(spark, base, "team_feed", req))
    teams = T.teams_from(entries).join(req.select("run_id", "request_seq", "league_id"), ["run_id", "request_seq"])
    known = teams.select("run_id", F.col("league_id").alias("idLeague"), "idTeam").where(
        F.col("idTeam").isNotNull()).distinct()
    return stand.join(known, ["run_id", "idLeague", "idTeam"], "left_anti").select(
        "run_id", "idStanding", "idLeague", "idTeam")



def team_points_progression(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Points and rank of each team per league and season on every run date, with the change since the
    previous date it was listed, from the last daily run of each date.

    A team listed in two groups of one league counts by its first row (smallest
    idStanding). Each (team, league, season) has at most one row per date, so
    the per-key window is bounded by the number of days.
    """
    env = league_envelopes(spark, base)
    runs = last_daily_runs(env)
    req = requests_of(env.join(runs.select("run_id"), "run_id", "left_semi"), country)
    rows = T.standings_from(answers(spark, base, "standing_feed", req), extra=["season", "run_date"])
    rows = rows.where(F.col("idTeam").isNotNull() & F.col("idLeague").isNotNull())
    keys = ["idTeam", "idLeague", "season"]
    first = earliest_by(rows, [*keys, "run_date"], ["run_id", "idStanding"], ["rank", "points"])
    w = Window.partitionBy(*keys).orderBy("run_date")
    return first.select(*keys, "run_date", "rank", "points",
                        (F.col("points") - F.lag("points").over(w)).cast("int").alias("points_change"))


def league_table_completeness(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Per run, league and season requested: teams registered in the chosen team body against teams listed
    in the chosen standings body, and how many registered teams the standings leave out."""
    env = league_envelopes(spark, base)
    req = requests_of(env, country)
    keys = ["run_id", "league_id", "season"]
    registered = T.teams_from(T.team_entries(answers(spark, base, "team_feed", req))).join(
        req.select("run_id", "request_seq", "league_id", "season"), ["run_id", "request_seq"]).select(
        *keys, "idTeam").where(F.col("idTeam").isNotNull()).distinct()
    listed = T.standings_from(answers(spark, base, "standing_feed", req), extra=["league_id", "season"]).select(
        *keys, "idTeam").where(F.col("idTeam").isNotNull()).distinct()
    both = registered.withColumn("r", F.lit(True)).join(listed.withColumn("s", F.lit(True)), [*keys, "idTeam"],
                                                        "full_outer")
    counts = both.groupBy(*keys).agg(
        F.count_if(F.col("r").isNotNull()).alias("registered_teams"),
        F.count_if(F.col("s").isNotNull()).alias("standings_teams"),
        F.count_if(F.col("r").isNotNull() & F.col("s").isNull()).alias("missing_in_standings"))
    requested = req.select(*keys).distinct()
    out = requested.join(counts, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                 for c in ["registered_teams", "standings_teams", "missing_in_standings"]])
    return out.withColumn("incomplete", F.col("missing_in_standings") > 0)


def season_team_statistics(spark: SparkSession, base: str, country: str = DEFAULT_COUNTRY,
                           season: int = 2023) -> DataFrame:
    """How one country's teams stand in its own competitions in one season, with team, league and ground names.

    The leagues are those of the latest listing that cover the season. Each takes its latest usable standings and
    team calls of that season, live polls included; a team that the team call lacks keeps null names.
    """
    covered = F.exists("e.seasons", lambda s: (s["year"] == season) & s["coverage"]["standings"])
    listed = latest_listing(spark, base).where((F.col("e.country.name") == country) & covered).select(
        F.col("e.league.id").alias("league_id"), F.col("e.league.name").alias("league_name"), "pos")
    leagues = earliest_by(listed.where("league_id is not null"), ["league_id"], ["pos"], ["league_name"])

    def latest(feed: str) -> DataFrame:
        calls = latest_calls(spark, base, feed, LEAGUE_KEYS, F.col("season") == season)
        return with_entries(spark, base, feed, calls.join(leagues, "league_id", "left_semi"), F.col("season") == season)

    teams = latest("team_feed").select("league_id", F.posexplode("entries").alias("pos", "e")).select(
        "league_id", "pos", F.col("e.team.id").alias("idTeam"), F.col("e.team.name").alias("team_name"),
        F.col("e.venue.name").alias("venue_name")).where("idTeam is not null")
    names = earliest_by(teams, ["league_id", "idTeam"], ["pos"], ["team_name", "venue_name"])
    rows = first_entry_rows(latest("standing_feed")).withColumn("idTeam", F.col("r.team.id"))
    whole = rows.join(leagues, "league_id").join(names, ["league_id", "idTeam"], "left")
    return whole.select(
        F.col("league_id").alias("idLeague"), "league_name", "group_pos", "row_pos", F.col("r.group").alias("groupLeague"),
        "idTeam", "team_name", "venue_name", F.col("r.rank").alias("rank"), F.col("r.points").alias("points"),
        F.col("r.all.played").alias("played"), F.col("r.all.win").alias("wins"), F.col("r.all.draw").alias("draws"),
        F.col("r.all.lose").alias("losts"), F.col("r.all.goals.for").alias("goals_for"),
        F.col("r.all.goals.against").alias("goals_against"))
