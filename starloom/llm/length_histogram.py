"""Exact token counts from a histogram of encoded lengths.

Documents are aggregated by encoded length first, so everything after the encoding
works on one row per distinct length. Suffix sums over the lengths then answer, for every
context limit, how many documents are longer and how many tokens survive truncation.

A null or empty text has length zero. Rows are counted as they come: repeated rows count
again, ids and other columns are never read. An empty table gives an empty histogram.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import encoder, stored

BLOCK = 1024


def encoded_lengths(docs: DataFrame, tokenizer_file: str, *, space_starts_word: bool,
                    text_col: str = "text") -> DataFrame:
    """One row per document: its number of token ids."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoder(tokenizer_file, space_starts_word).encode(batch.column(0).to_pylist())
            sizes = [len(ids) // 4 for ids in texts]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(lengths, "n_tokens long")


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Per distinct length: counts, suffix sums and truncated totals.

    ``longer_docs`` and ``longer_tokens`` cover documents strictly longer than
    ``n_tokens``; ``truncated_tokens`` is what remains of the corpus when every document is
    cut to ``n_tokens``; ``quantile`` is the share of documents up to this length.
    The sums run in two levels, within blocks of lengths and over the blocks, so
    no task sees all lengths. Both read the stored counts: texts are encoded once.
    """
    found = lengths.groupBy(F.col(length_col).cast("long").alias("n_tokens")).agg(F.count("*").alias("docs"))
    counts = (stored(found, "length_counts")
              .withColumn("tokens", F.col("n_tokens") * F.col("docs"))
              .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_after"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_after"),
                      F.sum("d").over(whole).alias("all_docs"),
                      F.sum("t").over(whole).alias("all_tokens")))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    longer = counts.join(blocks, "block").select(
        "n_tokens", "docs", "tokens", "all_docs", "all_tokens",
        (F.coalesce(F.sum("docs").over(within), F.lit(0)) + F.col("docs_after")).alias("longer_docs"),
        (F.coalesce(F.sum("tokens").over(within), F.lit(0)) + F.col("tokens_after")).alias("longer_tokens"))
    return longer.select(
        "n_tokens", "docs", "tokens", "longer_docs", "longer_tokens",
        (F.col("all_tokens") - F.col("longer_tokens") + F.col("longer_docs") * F.col("n_tokens"))
        .alias("truncated_tokens"),
        (1 - F.col("longer_docs") / F.col("all_docs")).alias("quantile"))
