"""The five warehouse tables, built per run from the landed bodies.

``leagues`` and ``countrys`` come from every entry of a run's league listing;
``teams``, ``venues`` and ``standings`` from the bodies chosen for the run's
requests. Every table carries ``run_id`` and the array positions it came from,
so row order (which decides the first country row and each standings id) is
data, not an accident of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.envelope import first_season, has_seasons
from feedloom.operators.keys import dense_ids_in_order, offsets_by_group
from feedloom.operators.latest import earliest_by
from feedloom.plans.requests import DEFAULT_COUNTRY, answers, league_envelopes, requests_of

NULL_COUNTRY_CODE = "WO"  # stored for a country without a code
UNKNOWN_FOUNDED = 0  # stored for a team without a founding year

LEAGUE_COLUMNS = ["idLeague", "name", "codeCountry", "logo", "season", "type", "startLeague", "endLeague"]
TEAM_COLUMNS = ["idTeam", "name", "teamCode", "Country", "founded", "logo"]
VENUE_COLUMNS = ["idVenue", "idTeam", "name", "address", "city", "capacity", "surface", "image"]
COUNTRY_COLUMNS = ["idCountry", "name", "codeCountry", "flag"]

_SIDES = [("Home", "home"), ("Away", "away"), ("Total", "all")]
_MEASURES = [("Played", "played"), ("Wins", "win"), ("Draws", "draw"), ("Losts", "lose")]
STANDING_COLUMNS = (
    ["idStanding", "idLeague", "rank", "idTeam", "points", "goalsDiff", "groupLeague"]
    + [f"{p}{m}" for p, _ in _SIDES for m in ["Played", "Wins", "Draws", "Losts", "GoalsFor", "GoalsAgainst"]]
)


# ---------------------------------------------------------------- leagues

def leagues_from(envelopes: DataFrame) -> DataFrame:
    """One row per listing entry with a non-empty seasons array, all countries, duplicates kept."""
    entries = envelopes.select("run_id", F.posexplode("entries").alias("entry_pos", "e"))
    s0 = first_season(F.col("e"))
    return entries.where(has_seasons(F.col("e"))).select(
        "run_id",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("e.league.id").alias("idLeague"),
        F.col("e.league.name").alias("name"),
        F.coalesce(F.col("e.country.code"), F.lit(NULL_COUNTRY_CODE)).alias("codeCountry"),
        F.col("e.league.logo").alias("logo"),
        s0["year"].alias("season"),
        F.col("e.league.type").alias("type"),
        s0["start"].alias("startLeague"),
        s0["end"].alias("endLeague"),
    )


def leagues_table(spark: SparkSession, base: str) -> DataFrame:
    return leagues_from(league_envelopes(spark, base))


# ---------------------------------------------------------------- countries

def countries_from(envelopes: DataFrame) -> DataFrame:
    """Per run: the first whole country row per exact name, numbered 1..n in code-point order, nulls last."""
    entries = envelopes.select("run_id", F.posexplode("entries").alias("pos", "e")).select(
        "run_id", "pos", F.col("e.country.name").alias("name"),
        F.col("e.country.code").alias("code"), F.col("e.country.flag").alias("flag"))
    first = earliest_by(entries, ["run_id", "name"], ["pos"], ["code", "flag"])
    numbered = dense_ids_in_order(first, "run_id", [F.col("name").asc_nulls_last()], "idCountry")
    return numbered.select(
        "run_id", "idCountry", "name",
        F.coalesce(F.col("code"), F.lit(NULL_COUNTRY_CODE)).alias("codeCountry"), "flag")


def countries_table(spark: SparkSession, base: str) -> DataFrame:
    return countries_from(league_envelopes(spark, base))


# ---------------------------------------------------------------- teams and venues

def team_entries(answered: DataFrame) -> DataFrame:
    """Each entry of each request's chosen team body (see :func:`~feedloom.plans.requests.answers`), with its array position."""
    return answered.select(
        "run_id", "run_date", "request_seq", "league_id", "season", "fetch_id",
        F.posexplode("entries").alias("entry_pos", "e"),
    ).withColumn("entry_pos", F.col("entry_pos").cast("int"))


def teams_from(entries: DataFrame) -> DataFrame:
    """Teams rows; entries whose venue is JSON null are quarantined elsewhere and left out."""
    return entries.where(F.col("e.venue").isNotNull()).select(
        "run_id", "request_seq", "entry_pos",
        F.col("e.team.id").alias("idTeam"),
        F.col("e.team.name").alias("name"),
        F.col("e.team.code").alias("teamCode"),
        F.col("e.team.country").alias("Country"),
        F.coalesce(F.col("e.team.founded"), F.lit(UNKNOWN_FOUNDED)).alias("founded"),
        F.col("e.team.logo").alias("logo"),
    )


def venues_from(entries: DataFrame) -> DataFrame:
    """Venue rows copied as delivered, with the call they came in; an all-null venue gives a row with a null id."""
    return entries.where(F.col("e.venue").isNotNull()).select(
        "run_id", "request_seq", "fetch_id", "entry_pos",
        F.col("e.team.id").alias("idTeam"),
        F.col("e.venue.id").alias("idVenue"),
        *[F.col(f"e.venue.{c}").alias(c) for c in ["name", "address", "city", "capacity", "surface", "image"]],
    )


def _team_entries(spark: SparkSession, base: str, country: str | None) -> DataFrame:
    req = requests_of(league_envelopes(spark, base), country)
    return team_entries(answers(spark, base, "team_feed", req))


def teams_table(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    return teams_from(_team_entries(spark, base, country))


def venues_table(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    return venues_from(_team_entries(spark, base, country)).drop("fetch_id")


# ---------------------------------------------------------------- standings

def flat_standing_rows(entries: Column) -> Column:
    """All standings rows of a body in walk order (entry, group, row), each tagged with its league id.

    Null or empty groups contribute nothing, so positions in the result are
    gap-free.
    """
    def rows_of_entry(e: Column) -> Column:
        groups = F.transform(
            e["league"]["standings"],
            lambda g: F.transform(g, lambda r: F.struct(e["league"]["id"].alias("idLeague"), r.alias("r"))),
        )
        return F.flatten(F.filter(groups, lambda g: g.isNotNull()))

    return F.flatten(F.filter(F.transform(entries, rows_of_entry), lambda x: x.isNotNull()))


def standing_columns(row: str = "s") -> list[Column]:
    """The 24 copied standings columns (all but idStanding) of a tagged row struct."""
    r = f"{row}.r"
    cols = [
        F.col(f"{row}.idLeague").alias("idLeague"),
        F.col(f"{r}.rank").alias("rank"),
        F.col(f"{r}.team.id").alias("idTeam"),
        F.col(f"{r}.points").alias("points"),
        F.col(f"{r}.goalsDiff").alias("goalsDiff"),
        F.col(f"{r}.group").alias("groupLeague"),
    ]
    for prefix, side in _SIDES:
        for name, field in _MEASURES:
            cols.append(F.col(f"{r}.{side}.{field}").alias(f"{prefix}{name}"))
        cols.append(F.col(f"{r}.{side}.goals.for").alias(f"{prefix}GoalsFor"))
        cols.append(F.col(f"{r}.{side}.goals.against").alias(f"{prefix}GoalsAgainst"))
    return cols


def standings_from(answered: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Standings rows of every answered request, with ``idStanding`` 1..N per run in walk order.

    Ids come from a per-request row count and a running offset computed on a
    narrow (one row per request) frame; the wide bodies are exploded in place
    and never sorted or gathered by run.
    """
    bodies = answered.withColumn("rows", flat_standing_rows(F.col("entries"))).drop("entries")
    counts = bodies.select("run_id", "request_seq", F.size("rows").alias("n"))
    offsets = offsets_by_group(counts, "run_id", ["request_seq"], "n", "offset")
    wide = bodies.join(offsets, ["run_id", "request_seq"])
    keep = ["run_id"] + (extra or [])
    return wide.select(*keep, "offset", F.posexplode("rows").alias("pos", "s")).select(
        *keep,
        (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("idStanding"),
        *standing_columns("s"),
    )


def standings_table(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    req = requests_of(league_envelopes(spark, base), country)
    return standings_from(answers(spark, base, "standing_feed", req))


def standings_all_countries(spark: SparkSession, base: str) -> DataFrame:
    return standings_table(spark, base, country=None)

