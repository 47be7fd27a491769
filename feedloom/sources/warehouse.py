"""Warehouse tables: typed contracts, create-if-missing, append and replace by name, versioned publication.

A :class:`TableContract` states a table's typed columns, its key, the
not-null columns, maximum string lengths (in characters) and an optional
storage layout (bucketing and sort columns). Strings are stored as ``STRING``:
the feed delivers over-long names that must still land, so lengths are
audited (:mod:`feedloom.operators.contract`) rather than enforced by the type.

:class:`Warehouse` is a catalog namespace whose tables are Parquet files
under one folder. Appends and replaces align columns by name. Changes that
must be all or nothing (an upsert) are written as a new version table and
published by repointing a view in one catalog operation: readers see the old
version or the new one, never a mix, and a failure before the switch leaves
the old version in place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    max_length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    sort_by: str | None = None
    buckets: int = 0
    lineage: tuple[Col, ...] = field(default=())

    @property
    def all_columns(self) -> tuple[Col, ...]:
        return self.columns + self.lineage

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.all_columns]

    def ddl(self, qualified: str) -> str:
        cols = ", ".join(f"`{c.name}` {c.type}" for c in self.all_columns)
        layout = ""
        if self.bucket_by:
            layout = f" CLUSTERED BY (`{self.bucket_by}`)"
            if self.sort_by:
                layout += f" SORTED BY (`{self.sort_by}`)"
            layout += f" INTO {self.buckets} BUCKETS"
        return f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet{layout}"

    def conform(self, df: DataFrame) -> DataFrame:
        """The frame's columns picked by name, in contract order and cast to contract types."""
        return df.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in self.all_columns])

    def with_lineage(self, *cols: Col) -> "TableContract":
        return TableContract(self.name, self.columns, self.key, self.bucket_by, self.sort_by, self.buckets,
                             tuple(cols))

    def with_layout(self, buckets: int) -> "TableContract":
        return TableContract(self.name, self.columns, self.key, self.bucket_by, self.sort_by, buckets,
                             self.lineage)


def _s(name: str, n: int | None = None, not_null: bool = False) -> Col:
    return Col(name, "STRING", n, not_null)


def _key(name: str) -> Col:
    return Col(name, "BIGINT", None, True)


# The five warehouse tables: typed columns, keys, not-null columns and maximum lengths in characters
LEAGUES = TableContract("leagues", (
    _key("idLeague"), _s("name", 255), _s("codeCountry", 3), _s("logo", 1000), Col("season", "INT"),
    _s("type", 100), _s("startLeague", 20), _s("endLeague", 20)), key=("idLeague",))
TEAMS = TableContract("teams", (
    _key("idTeam"), _s("name", 255), _s("teamCode", 5), _s("logo", 1000), _s("Country", 255),
    Col("founded", "INT")), key=("idTeam",))
VENUES = TableContract("venues", (
    _key("idVenue"), Col("idTeam", "BIGINT", None, True), _s("name", 255), _s("address", 255), _s("city", 255),
    Col("capacity", "INT"), _s("surface", 25), _s("image", 1000)), key=("idVenue",))
COUNTRYS = TableContract("countrys", (
    _key("idCountry"), _s("codeCountry", 3), _s("name", 255), _s("flag", 1000)), key=("idCountry",))
STANDINGS = TableContract("standings", (
    _key("idStanding"), Col("idLeague", "BIGINT"), Col("rank", "INT"), Col("idTeam", "BIGINT"),
    Col("points", "INT"), Col("goalsDiff", "INT"), _s("groupLeague", 255),
    *[Col(f"{side}{m}", "INT") for side in ("Home", "Away", "Total")
      for m in ("Played", "Wins", "Draws", "Losts", "GoalsFor", "GoalsAgainst")]),
    key=("idStanding",), bucket_by="idTeam", sort_by="rank", buckets=8)

CONTRACTS = {c.name: c for c in (LEAGUES, TEAMS, VENUES, COUNTRYS, STANDINGS)}
RUN_ID = Col("run_id", "BIGINT")


PUBLISHED = "_PUBLISHED"  # marks the folder of a version that readers have seen; Spark skips such names


class Warehouse:
    """A catalog namespace of Parquet tables under ``location``."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"bad namespace {namespace!r}")
        self.spark, self.ns, self.location = spark, namespace, location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.location}'")

    def q(self, name: str) -> str:
        return f"`{self.ns}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.q(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.ns}.{name}")

    @classmethod
    def attach(cls, spark: SparkSession, namespace: str, location: str) -> "Warehouse":
        """Open a warehouse written by an earlier session (whose catalog may be gone).

        Every table folder under ``location`` that holds a ``_SUCCESS`` marker is
        registered again; each versioned table's view points at the last version
        that was published, so one that was only written is ignored.
        """
        wh = cls(spark, namespace, location)
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(wh.location)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        complete = [st.getPath().getName() for st in fs.listStatus(root)
                    if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
        latest: dict[str, tuple[int, str]] = {}
        for name in complete:
            m = re.fullmatch(r"(.+)__v(\d+)", name)
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{wh.location}/{name}/{PUBLISHED}")) and int(m.group(2)) > latest.get(m.group(1), (0, ""))[0]:
                latest[m.group(1)] = (int(m.group(2)), name)
        for name in complete:
            if name not in latest:
                spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.q(name)} USING parquet LOCATION '{wh.location}/{name}'")
        for base, (_, vname) in latest.items():
            wh._point(base, vname)
        return wh

    # -------------------------------------------------------------- plain tables

    def create_tables(self, contracts, prefix: str = "") -> None:
        """Create each contract's typed table if it is missing; existing data stays."""
        for c in contracts:
            self.spark.sql(c.ddl(self.q(prefix + c.name)))

    def reset(self, contracts, prefix: str = "") -> None:
        """Drop and recreate the tables empty (used for staging tables)."""
        for c in contracts:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.q(prefix + c.name)}")
        self.create_tables(contracts, prefix)

    def clone_empty(self, source: str, target: str) -> None:
        """Recreate ``target`` as an empty table with ``source``'s columns and layout (bucketing included)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.q(target)}")
        self.spark.sql(f"CREATE TABLE {self.q(target)} LIKE {self.q(source)} USING parquet")

    def append(self, contract: TableContract, df: DataFrame, prefix: str = "") -> None:
        """Append rows matched to the table's columns by name (never by position).

        Rows for a versioned table go into its current version.
        """
        if not self.versions(prefix + contract.name):
            self.create_tables([contract], prefix)
        target = self.q(self.stored(prefix + contract.name))
        contract.conform(df).select(*self.spark.table(target).columns).write.insertInto(target)

    def replace(self, contract: TableContract, df: DataFrame, prefix: str = "") -> None:
        """Replace a table's rows and schema, applying the contract's types and layout again.

        The new rows are written before the old ones go: see :meth:`publish`.
        """
        self.publish(prefix + contract.name, df, contract)

    # -------------------------------------------------------------- versioned tables

    def versions(self, name: str) -> list[int]:
        pattern = re.compile(rf"^{re.escape(name.lower())}__v(\d+)$")
        tables = self.spark.sql(f"SHOW TABLES IN `{self.ns}`").collect()
        return sorted(int(m.group(1)) for t in tables if (m := pattern.match(t["tableName"].lower())))

    def stored(self, name: str) -> str:
        """The table that holds the rows of ``name``: its last version, or itself if it has none."""
        versions = self.versions(name)
        return f"{name}__v{versions[-1]}" if versions else name

    def publish(self, name: str, df: DataFrame, contract: TableContract | None = None) -> int:
        """Write ``df`` as the next version of ``name`` and repoint the view ``name`` at it.

        Returns the version number. A plain table of this name becomes an earlier version. If the write or the
        switch fails, ``name`` keeps its old rows.
        """
        version = (self.versions(name) or [0])[-1] + 1
        earlier = None
        if self.exists(name) and self.spark.catalog.getTable(f"{self.ns}.{name}").tableType != "VIEW":
            earlier, version = f"{name}__v{version}", version + 1
        vname = f"{name}__v{version}"
        out = contract.conform(df) if contract is not None else df
        writer = out.write.format("parquet").mode("errorifexists")
        if contract is not None and contract.bucket_by and contract.buckets:
            # one file for each bucket
            writer = out.repartition(contract.buckets, contract.bucket_by).write.format("parquet").mode("errorifexists")
            writer = writer.bucketBy(contract.buckets, contract.bucket_by)
            if contract.sort_by:
                writer = writer.sortBy(contract.sort_by)
        try:
            writer.saveAsTable(f"{self.ns}.{vname}")
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.q(vname)}")
            raise
        if earlier:
            self._mark_published(name)  # first, so that a new session finds the rows if this one ends here
            self.spark.sql(f"ALTER TABLE {self.q(name)} RENAME TO {self.q(earlier)}")
        try:
            self._point(name, vname)
        except Exception:
            if earlier:
                self.spark.sql(f"ALTER TABLE {self.q(earlier)} RENAME TO {self.q(name)}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.q(vname)}")
            raise
        self._mark_published(vname)
        return version

    def _point(self, name: str, stored: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.q(name)} AS SELECT * FROM {self.q(stored)}")

    def _mark_published(self, stored: str) -> None:
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{stored.lower()}/{PUBLISHED}")
        marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
