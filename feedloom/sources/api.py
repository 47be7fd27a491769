"""The API as a table: a Spark data source that sends one call for each league and season that a query asks for.

    spark.dataSource.register(api_source(transport))
    spark.read.format("football_api").option("endpoint", "teams").load().where("season = 2023 and league_id in (1, 2)")

Filters on ``league_id`` and ``season`` become the parameters of the calls, so nothing else is requested. Each row is one
call with its status and body; reading the frame again sends the calls again, so store it first.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from feedloom.operators.calendar import PER_MINUTE
from feedloom.sources.rest import Transport

PARAMETERS = ("league_id", "season")


class Calls(InputPartition):
    """Calls that one task sends, each with the second at which its turn comes."""

    def __init__(self, calls: list[tuple[float, int, int]]):
        self.calls = calls


class ApiReader(DataSourceReader):
    def __init__(self, transport: Transport, endpoint: str, per_minute: float, calls_per_task: int):
        self.transport, self.endpoint, self.per_minute, self.calls_per_task = transport, endpoint, per_minute, calls_per_task
        self.asked: dict[str, set[int]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or f.attribute not in [(p,) for p in PARAMETERS]:
                yield f
            else:
                name = f.attribute[0]
                self.asked[name] = self.asked.get(name, values) & values

    def partitions(self) -> Sequence[InputPartition]:
        missing = [p for p in PARAMETERS if p not in self.asked]
        if missing:
            raise ValueError(f"the API answers for named leagues and seasons only: filter by {' and '.join(missing)}")
        wanted = [(league, season) for season in sorted(self.asked["season"] - {None}) for league in sorted(self.asked["league_id"] - {None})]
        pause, now = 60 / self.per_minute if self.per_minute else 0, time.time()
        calls = [(now + i * pause, *call) for i, call in enumerate(wanted)]
        return [Calls(calls[i:i + self.calls_per_task]) for i in range(0, len(calls), self.calls_per_task)] or [Calls([])]

    def read(self, partition: Calls) -> Iterator[tuple]:
        for at, league, season in partition.calls:
            time.sleep(max(0, at - time.time()))
            status, body = self.transport.get(self.endpoint, {"league": league, "season": season}, f"{self.endpoint}/{league}/{season}")
            yield league, season, status, body


def api_source(transport: Transport, name: str = "football_api") -> type[DataSource]:
    """A data source that sends its calls through ``transport``.

    Options: ``endpoint`` (default teams), ``callsPerMinute`` (over all tasks; 0 for no limit) and ``callsPerTask``.
    """
    class ApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return "league_id bigint, season int, status int, body string"

        def reader(self, schema: StructType) -> DataSourceReader:
            return ApiReader(transport, self.options.get("endpoint", "teams"), float(self.options.get("callsPerMinute", PER_MINUTE)),
                             int(self.options.get("callsPerTask", PER_MINUTE)))
    return ApiSource


def query_api(spark: SparkSession, transport: Transport, endpoint: str, leagues: Sequence[int], season: int,
              calls_per_minute: float = PER_MINUTE) -> DataFrame:
    """The answers for some leagues in one season, lazily: one row and one call for each league."""
    if not leagues:
        return spark.createDataFrame([], "league_id bigint, season int, status int, body string")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    source = api_source(transport)
    spark.dataSource.register(source)
    return spark.read.format(source.name()).option("endpoint", endpoint).option("callsPerMinute", calls_per_minute).load().where(
        (F.col("season") == season) & F.col("league_id").isin(list(leagues)))
