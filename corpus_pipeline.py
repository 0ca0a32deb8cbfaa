"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder) and works on all that the stage before kept. All but
the last return the columns of ``documents``; the last returns where each piece of a document
goes. Results are stored between stages, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.common import stored
from starloom.llm.decontaminate import drop_contaminated
from starloom.llm.jobs import BYTE_VOCABULARY, table, tokenizer
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.quality import drop_low_quality, fit_lines
from starloom.llm.substring_dedup import drop_repeats


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the fixed rules and hold mostly content lines."""
    return drop_low_quality(docs, fit_lines(docs, table(spark, folder, "labels")))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, 80)


def substring_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return drop_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer(BYTE_VOCABULARY), 0)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, folder)
