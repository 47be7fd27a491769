"""Typed decoding of landed response envelopes.

A landing row holds one HTTP call: request parameters, timing, HTTP status and
the raw body. Bodies are decoded with ``from_json`` against a narrow schema
that names only the paths the tables read; Jackson skips everything else, so a
decode costs one streaming pass over the text and never builds the unused
parts. A leaf of the wrong JSON type becomes a null without losing its
siblings. Text that is not one complete JSON object decodes to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType, VariantType

# Entry schemas: one element of the ``response`` array of each endpoint.
LEAGUE_ENTRY = (
    "STRUCT<league: STRUCT<id: BIGINT, name: STRING, type: STRING, logo: STRING>, "
    "country: STRUCT<name: STRING, code: STRING, flag: STRING>, "
    "seasons: ARRAY<STRUCT<year: INT, start: STRING, `end`: STRING, current: BOOLEAN, "
    "coverage: STRUCT<standings: BOOLEAN>>>>"
)

TEAM_ENTRY = (
    "STRUCT<team: STRUCT<id: BIGINT, name: STRING, code: STRING, country: STRING, founded: INT, logo: STRING>, "
    "venue: STRUCT<id: BIGINT, name: STRING, address: STRING, city: STRING, capacity: INT, surface: STRING, "
    "image: STRING>>"
)

_SIDE = "STRUCT<played: INT, win: INT, draw: INT, lose: INT, goals: STRUCT<`for`: INT, against: INT>>"
STANDING_ROW = (
    f"STRUCT<rank: INT, team: STRUCT<id: BIGINT>, points: INT, goalsDiff: INT, `group`: STRING, "
    f"home: {_SIDE}, away: {_SIDE}, `all`: {_SIDE}>"
)
STANDING_ENTRY = f"STRUCT<league: STRUCT<id: BIGINT, standings: ARRAY<ARRAY<{STANDING_ROW}>>>>"

ENTRY_SCHEMAS = {
    "league_feed": LEAGUE_ENTRY,
    "team_feed": TEAM_ENTRY,
    "team_archive": TEAM_ENTRY,
    "standing_feed": STANDING_ENTRY,
}


def _read_as(kind: DataType) -> DataType:
    """The type to parse JSON with: text is read as a variant first, because Spark turns any value into text."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _read_as(f.dataType)) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_read_as(kind.elementType))
    return VariantType() if isinstance(kind, StringType) else kind


def _with_text(value: Column, kind: DataType) -> Column:
    """A value parsed with :func:`_read_as` in its own type: variants that hold no text become null."""
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if _read_as(kind) == kind:
        return value
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda e: _with_text(e, kind.elementType))
    return F.when(value.isNotNull(), F.struct(*[_with_text(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))


def _parsed(members: list[StructField]) -> Column:
    """``body`` (the given members) and ``_corrupt_record`` of a response's text.

    ``body`` is null unless the text is one JSON object and nothing else: it is read as the member of another object,
    where text behind it is an error.
    """
    record = StructType([StructField("body", StructType(members)), StructField("_corrupt_record", StringType())])
    return F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), record, {"columnNameOfCorruptRecord": "_corrupt_record"})


def _each_entry() -> Column:
    """The entries one by one, for a ``response`` array that holds more than objects."""
    return F.from_json("body", "STRUCT<response: ARRAY<VARIANT>>")["response"]


def with_envelope(feed: DataFrame, entry_schema: str) -> DataFrame:
    """Add ``parsed`` and ``env`` (results, response) to a landing frame.

    ``parsed`` has the raw ``body`` and ``_corrupt_record``, which is set when the text or any number isn't as expected.
    ``errors`` stays a variant, so a text differs from an array. An entry of ``response`` that isn't an object has only
    null fields and spoils no other entry.
    """
    entry = StructType.fromDDL(f"e {entry_schema}")["e"].dataType
    found = feed.withColumn("parsed", _parsed([StructField("results", LongType()), StructField("errors", VariantType()),
                                               StructField("response", ArrayType(_read_as(entry)))]))
    mixed = F.transform(_each_entry(), lambda e: F.from_json(F.to_json(e), _read_as(entry)))
    response = F.coalesce("parsed.body.response", F.when(F.col("parsed.body").isNotNull(), mixed))
    return found.withColumn("env", F.struct(F.col("parsed.body.results").alias("results"),
                                            _with_text(response, ArrayType(entry)).alias("response")))


def errors_present(errors: Column) -> Column:
    """True when the ``errors`` member is a non-empty JSON array or object."""
    kind = F.schema_of_variant(errors)
    nested = kind.startswith("ARRAY") | kind.startswith("OBJECT")
    return F.coalesce(nested & ~F.to_json(errors).isin("[]", "{}"), F.lit(False))


def decode(feed: DataFrame, entry_schema: str) -> DataFrame:
    """Add ``env`` (results, response), ``usable`` and ``body_chars`` to a landing frame.

    A usable call has status 200 and a body that is a JSON object with a
    ``response`` array and no errors.
    """
    found = with_envelope(feed, entry_schema)
    usable = (F.col("status") == 200) & F.col("env.response").isNotNull() & ~errors_present(F.col("parsed.body.errors"))
    return found.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "body_chars", F.char_length("body").cast("bigint")).drop("parsed")


def with_usable(feed: DataFrame) -> DataFrame:
    """Add ``usable`` as :func:`decode` does, without decoding any entry: enough to choose between calls."""
    if "usable" in feed.columns:
        return feed
    outline = _parsed([StructField("errors", VariantType()),
                       StructField("response", ArrayType(StructType([StructField("league", StructType([]))])))])

    def passes(found: Column) -> Column:
        listed = found["body"]["response"].isNotNull() | (found["body"].isNotNull() & _each_entry().isNotNull())
        return (F.col("status") == 200) & listed & ~errors_present(found["body"]["errors"])

    # Spark moves filters into the scan's stage, where each mention of a parsed body parses it again; here it has one mention
    return feed.withColumn("usable", F.coalesce(F.exists(F.array(outline), passes), F.lit(False)))


def first_season(entry: Column) -> Column:
    """First listed season of a league entry, null when the list is empty or missing."""
    return F.get(entry["seasons"], 0)


def has_seasons(entry: Column) -> Column:
    return F.coalesce(F.size(entry["seasons"]) > 0, F.lit(False))


def requested_season(entry: Column, season: int | None = None) -> Column:
    """The season of a league entry that a run asks for: the first listed one, or the one of a given year."""
    if season is None:
        return first_season(entry)
    return F.get(F.filter(entry["seasons"], lambda s: s["year"] == season), 0)


def is_covered_request(entry: Column, country: str | None, season: int | None = None) -> Column:
    """A league entry that becomes a request: its requested season has standings coverage
    (null counts as false) and, when a country is given, its country name equals it
    exactly (case, spaces and Unicode form all matter)."""
    cond = has_seasons(entry) & F.coalesce(requested_season(entry, season)["coverage"]["standings"], F.lit(False))
    if country is not None:
        cond = cond & F.coalesce(entry["country"]["name"] == F.lit(country), F.lit(False))
    return cond
