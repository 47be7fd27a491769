"""WARC archives: write one record for each page, and read the archives back in parallel.

An archive has no index, and what looks like the start of a record can be part of a page. Tasks therefore only propose
records: each possible start names the place where its length says that the next record begins. Only what can be reached
from the start of the file, from record to record, is real. Chains are followed inside each part of a file first; pointer
jumping then joins the parts in as many rounds as their number has binary digits.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedloom.session import fresh_subdir, materialize

LINE = "\r\n"
BLANK = LINE * 2
BEFORE = f"{BLANK}WARC/1."  # ends one record and starts the next; no header can hold it
SHA1_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"  # names this kind of revisit in the standard


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives state it: 20 bits at a time."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), SHA1_DIGITS, BASE32)


@F.pandas_udf(BinaryType())
def _packed(data: pd.Series) -> pd.Series:
    return data.map(lambda d: zlib.compress(d, 1))


@F.pandas_udf(BinaryType())
def _unpacked(data: pd.Series) -> pd.Series:
    return data.map(zlib.decompress)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``id``, ``uri``, ``payload``) to WARC files in the new folder ``path``.

    Of records with the same payload of at least ``least_bytes``, the one with the largest id is a response and the others
    are revisits that refer to it, without the payload. Rows that share this id are all responses. A null payload is empty,
    a record without an id is a revisit if its payload has another one, and a null ``uri`` is left out. Other columns are
    ignored; an empty table gives no records. A file's size follows from that of its task.
    """
    rows = pages.select(F.col("id").cast("long").alias("id"), "uri", F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumns({"bytes": F.octet_length("payload"), "digest": base32_sha1(F.col("payload").cast("binary"))})
    first = rows.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes").agg(F.max("id").alias("first"))
    # payloads are most of what the join moves
    packed = rows.withColumn("payload", _packed(F.col("payload").cast("binary")))
    other = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = packed.join(first, ["digest", "bytes"], "left").withColumn("revisit", other)

    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit(LINE))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("bytes"), F.lit(BLANK))
    length = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    # a line break in an address would end its line
    uri = F.regexp_replace(F.regexp_replace("uri", "\r", "%0D"), "\n", "%0A")
    record = F.concat(
        F.lit(f"WARC/1.0{LINE}"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("id"))), line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(F.col("revisit"), F.concat(line("WARC-Refers-To", name(F.col("first"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), F.lit("Content-Length: "), length, F.lit(BLANK), http,
        F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    rows.withColumn("payload", _unpacked("payload").cast("string")).select(record).write.option("lineSep", BLANK).text(path)


def _field(header: Column, name: str, value: str) -> Column:
    found = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*{value}[ \t]*\r?$", 1)
    return F.when(found != "", found)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files in ``path``, cut at every place that could start a record: ``file``, ``part`` and ``piece`` in order, ``text``."""
    # Spark reads parts of large files in parallel; each piece belongs to the part it starts in
    return spark.read.option("lineSep", BEFORE).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("piece"), F.col("value").alias("text"))


def _described(texts: DataFrame) -> DataFrame:
    """Replace ``text``, a record without its first bytes, by its header's fields and its payload's size and digest.

    ``block`` says how many bytes the record needs behind its header; null if this is no record.
    """
    header = F.substring_index("text", BLANK, 1)
    known = F.octet_length(header) < F.octet_length("text")
    block = F.when(known, _field(header, "Content-Length", r"(\d{1,18})").cast("long"))
    of = lambda name: _field(header, name, "<urn:page:(-?[0-9]+)>").cast("long")
    head = F.octet_length(header) + 4
    # the block of an HTTP response starts with headers of its own, which end at a blank line too
    both = F.when(header.rlike("(?im)^Content-Type:[ \t]*application/http"), F.octet_length(F.substring_index("text", BLANK, 2)) + 4).otherwise(head)
    payload = F.substring(F.col("text").cast("binary"), both + 1, (head + block - both).cast("int"))
    http = F.substring_index(F.substring_index("text", BLANK, 2), BLANK, -1)
    revisit = _field(header, "WARC-Type", r"(\w+)") == "revisit"
    return texts.select(
        *[c for c in texts.columns if c != "text"], F.octet_length("text").cast("long").alias("bytes"), head.cast("long").alias("head"),
        block.alias("block"), F.sha2(F.col("text").cast("binary"), 256).alias("content"),
        F.struct(
            of("WARC-Record-ID").alias("id"), _field(header, "WARC-Target-URI", r"(.*?)").alias("uri"),
            _field(header, "WARC-Type", r"(\w+)").alias("record_type"), of("WARC-Refers-To").alias("refers_to"),
            F.when(revisit, _field(http, "Content-Length", r"(\d{1,18})").cast("long")).otherwise(F.octet_length(payload)).alias("payload_bytes"),
            F.when(revisit, _field(header, "WARC-Payload-Digest", "sha1:([A-Z2-7]+)")).otherwise(base32_sha1(payload)).alias("payload_digest"),
        ).alias("record"))


GAP = len(BEFORE)


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """For each possible record of one part of a file, the first place behind this part that its chain leads to."""
    starts, following = rows["start"].tolist(), rows["next"].tolist()
    exits: dict[int, int | None] = {}
    for start, after in zip(reversed(starts), reversed(following)):
        exits[start] = None if pd.isna(after) else int(after) if after > starts[-1] else exits.get(int(after))
    return pd.DataFrame({"file": rows["file"], "start": starts, "exit": pd.array([exits[s] for s in starts], "Int64")})


def _reached(rows: pd.DataFrame) -> pd.DataFrame:
    """The real records of one part of a file: those on the chain from the place where the file's chain enters it."""
    after = dict(zip(rows["start"].tolist(), rows["next"].tolist()))
    real, at = [], next(iter(rows["start"][rows["entered"]].tolist()), None)
    while at in after:
        real.append(at)
        at = after[at]  # a length can't be negative, so this ends
    return pd.DataFrame({"file": rows["file"].iloc[0], "start": real})


def _real_records(possible: DataFrame) -> DataFrame:
    """``file`` and ``start`` of those records that can be reached from the start of their file.

    ``possible`` has ``file``, ``part``, ``start`` and ``next``, the place where the following record must start.
    """
    hops = materialize(possible.groupBy("file", "part").applyInPandas(
        lambda rows: _exits(rows.sort_values("start")), "file string, start long, exit long"), "warc-exits")
    parts = possible.groupBy("file").agg(F.count_distinct("part").alias("n")).agg(F.max("n")).first()[0] or 0
    entered = hops.where("start = 0").select("file", "start")
    # only places where some chain leaves a part can be entered: a few in each part
    hops = hops.join(hops.select("file", F.col("exit").alias("start")).distinct().unionByName(entered), ["file", "start"], "left_semi").where("exit is not null")
    for _ in range((parts - 1).bit_length() if parts else 0):
        ahead = entered.join(hops, ["file", "start"]).select("file", F.col("exit").alias("start"))
        entered = materialize(entered.unionByName(ahead).distinct(), "warc-entered")
        further = hops.select("file", F.col("start").alias("exit"), F.col("exit").alias("further"))
        hops = materialize(hops.join(further, ["file", "exit"]).select("file", "start", F.col("further").alias("exit")), "warc-exits")
    marked = possible.join(entered.withColumn("entered", F.lit(True)), ["file", "start"], "left").withColumn("entered", F.coalesce("entered", F.lit(False)))
    return marked.groupBy("file", "part").applyInPandas(_reached, "file string, start long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files (not compressed) in ``path``.

    Returns ``id`` and ``uri``, ``record_type``, ``refers_to`` (the id of a revisit's response), and ``payload_bytes`` and
    ``payload_digest`` of the whole payload: read from it, or for revisits, which have none, as their header states them.
    Ids are null in records of other writers. What follows a damaged record in its file can't be reached; a file that
    breaks off gives what is left of its last record. A folder of empty files gives an empty result.
    """
    pieces = materialize(_described(_pieces(spark, path)), "warc-pieces")  # without texts
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("bytes") + GAP
    parts = pieces.groupBy("file", "part").agg(F.sum(size).alias("size"))
    parts = parts.select("file", "part", F.coalesce(F.sum("size").over(before("file", "part")), F.lit(0)).alias("at"))
    placed = pieces.join(parts, ["file", "part"]).withColumn("start", F.col("at") + F.coalesce(F.sum(size).over(before("file", "part", "piece")), F.lit(0)))
    placed = materialize(placed.withColumn("next", F.col("start") + F.col("head") + F.col("block") + GAP).drop("at", "piece"), "warc-placed")

    real = _real_records(placed.select("file", "part", "start", "next")).withColumn("real", F.lit(True))
    # a real record goes on over all pieces up to the next one, also into later parts of the file
    marked = placed.join(real, ["file", "start"], "left").withColumn(
        "own", F.when(F.col("real"), F.struct("start", (F.col("bytes") < F.col("head") + F.col("block")).alias("goes_on"))))
    marked = materialize(marked, "warc-records")
    last = marked.groupBy("file", "part").agg(F.max("own").alias("last"))
    last = last.select("file", "part", F.last("last", ignorenulls=True).over(before("file", "part")).alias("earlier"))
    here = Window.partitionBy("file", "part").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    cut = marked.select("file", "part", "start", "content", F.last("own", ignorenulls=True).over(here).alias("owner")).join(
        last, ["file", "part"]).withColumn("owner", F.coalesce("owner", "earlier")).where("owner.goes_on").select(
        "file", F.col("owner.start").alias("record"), "start", "content")
    whole = marked.where("real and not own.goes_on").select("record.*")
    if marked.where("own.goes_on").isEmpty():
        return whole
    # records that hold the start of another one: read their pieces again and put them together
    cut = materialize(cut, "warc-cut")
    texts = _pieces(spark, path).select(F.sha2(F.col("text").cast("binary"), 256).alias("content"), "text")
    texts = texts.join(cut.select("content").distinct(), "content", "left_semi").dropDuplicates(["content"])
    joined = cut.join(texts, "content").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("texts"))
    return whole.unionByName(_described(joined.select(F.array_join("texts.text", BEFORE).alias("text"))).select("record.*"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives, repeated ones as revisits, and return what the archives hold."""
    path = fresh_subdir(spark, "archives")
    pages = spark.read.parquet(f"{base}/pages.parquet")
    write_archives(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload")), path)
    return read_archives(spark, path).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
