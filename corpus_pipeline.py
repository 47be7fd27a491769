"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base) and returns what it keeps, with the columns of ``documents``; the last one
returns the pieces of packed sequences. ``base`` is the folder with the benchmark and the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.decontamination import drop_contaminated
from feedloom.llm.near_duplicates import drop_near_duplicates
from feedloom.llm.packing import pack_for_training
from feedloom.llm.secrets import redact_documents
from feedloom.llm.toxicity import drop_toxic
from feedloom.session import materialize

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_documents),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again by the next one."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name)
    return docs
