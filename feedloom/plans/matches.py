"""What standings tell about matches: results between two polls, and each ground's home record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.sequence import previous_in_order
from feedloom.plans.loads import ROWS_PER_BUCKET, new_warehouse
from feedloom.plans.standings import LEAGUE_KEYS, current_bodies, first_entry_rows
from feedloom.session import materialize
from feedloom.sources.landing import ORDER, latest_calls, read_feed, with_entries
from feedloom.sources.warehouse import Col, TableContract, Warehouse

# result column: where a standings row has its running total
TOTALS = {"home_matches": "home.played", "away_matches": "away.played", "wins": "all.win", "draws": "all.draw", "losts": "all.lose",
          "goals_for": "all.goals.for", "goals_against": "all.goals.against"}


def match_results_from_standings(spark: SparkSession, base: str) -> DataFrame:
    """Each team's matches between two successive standings: where it played, how it ended and the goals.

    A row appears with the first call that counts more matches than the team's previous one; matches between two calls
    stay together. A team's first call gives no row, and rows with a missing total are skipped.
    """
    calls = read_feed(spark, base, "standing_feed").where("usable")
    groups = calls.select(*LEAGUE_KEYS, *ORDER, F.posexplode(F.get("env.response", 0)["league"]["standings"]).alias("group_pos", "g"))
    # a team listed twice in a group counts with its first row
    firsts = F.filter("g", lambda r, i: F.array_position(F.col("g")["team"]["id"], r["team"]["id"]) == i + 1)
    keys = [*LEAGUE_KEYS, "group_pos", "idTeam"]
    rows = groups.select(*LEAGUE_KEYS, *ORDER, "group_pos", F.explode(firsts).alias("r")).select(
        *LEAGUE_KEYS, *ORDER, "group_pos", F.col("r.team.id").alias("idTeam"), *[F.col(f"r.{path}").alias(name) for name, path in TOTALS.items()])
    rows = rows.dropna(subset=["idTeam", *TOTALS]).dropDuplicates([*keys, "fetch_id"])
    rows = previous_in_order(rows, keys, ORDER, list(TOTALS), F.date_trunc("hour", "fetched_at"))
    more = F.col("home_matches") + F.col("away_matches") > F.col("prev_home_matches") + F.col("prev_away_matches")
    return rows.where(more).select(*keys, "fetch_id", F.col("fetched_at").alias("seen_at"),
                                   *[(F.col(c) - F.col(f"prev_{c}")).alias(c) for c in TOTALS])


HOME_ROWS = TableContract("home_rows", (
    *[Col(c, "BIGINT") for c in ("league_id", "season", "idTeam", "rank", "played", "win", "goals_for", "goals_against")],), bucket_by="idTeam", sort_by="rank")
TEAM_GROUNDS = TableContract("team_grounds", (
    Col("idTeam", "BIGINT"), Col("grounds", "ARRAY<STRUCT<league_id: BIGINT, season: INT, idVenue: BIGINT>>")), bucket_by="idTeam")


def ground_home_statistics(spark: SparkSession, base: str, warehouse: Warehouse | None = None, buckets: int | None = None) -> DataFrame:
    """Home record of every ground per season: its teams, and their home matches, wins and goals over all leagues.

    Current standings and the teams' grounds are stored in equally many buckets by team (one for every million standings
    rows, unless given), so they are joined bucket by bucket, without a shuffle.
    """
    wh = warehouse or new_warehouse(spark, "grounds")
    home = first_entry_rows(current_bodies(spark, base)).where("r.team.id is not null").select(
        *LEAGUE_KEYS, F.col("r.team.id").alias("idTeam"), F.col("r.rank").alias("rank"), F.col("r.home.played").alias("played"),
        F.col("r.home.win").alias("win"), F.col("r.home.goals.for").alias("goals_for"), F.col("r.home.goals.against").alias("goals_against"))
    home = materialize(home, "home-rows")
    buckets = buckets or -(-home.count() // ROWS_PER_BUCKET) or 1
    teams = with_entries(spark, base, "team_feed", latest_calls(spark, base, "team_feed", LEAGUE_KEYS))
    first = F.filter("entries", lambda e, i: F.array_position(F.col("entries")["team"]["id"], e["team"]["id"]) == i + 1)
    grounds = teams.select(*LEAGUE_KEYS, F.explode(first).alias("e")).where("e.venue.id is not null").groupBy(F.col("e.team.id").alias("idTeam")).agg(
        F.collect_list(F.struct(*LEAGUE_KEYS, F.col("e.venue.id").alias("idVenue"))).alias("grounds"))  # as many as the team has leagues
    wh.replace(HOME_ROWS.with_layout(buckets), home)
    wh.replace(TEAM_GROUNDS.with_layout(buckets), grounds)
    here = lambda g: (g["league_id"] == F.col("league_id")) & (g["season"] == F.col("season"))
    joined = wh.table(HOME_ROWS.name).join(wh.table(TEAM_GROUNDS.name), "idTeam").withColumn("idVenue", F.get(F.filter("grounds", here), 0)["idVenue"])
    return joined.where("idVenue is not null").groupBy("idVenue", F.col("season").cast("int").alias("season")).agg(
        F.count_distinct("idTeam").alias("teams"), F.sum("played").alias("home_played"), F.sum("win").alias("home_wins"),
        F.sum("goals_for").alias("home_goals_for"), F.sum("goals_against").alias("home_goals_against"))
