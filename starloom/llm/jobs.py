"""The operators applied to a folder of tables, each with compact digests of its results.

Every job takes (spark, folder), reads whole tables and returns one row per document,
page, conversation or piece.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontaminate as passages
from starloom.llm import quality
from starloom.llm.chat import format_conversations, read_conversation, unescape
from starloom.llm.hard_negatives import hard_negatives
from starloom.llm.html_text import extract_text
from starloom.llm.language import fit_languages, predict_languages
from starloom.llm.length_histogram import encoded_lengths, length_histogram
from starloom.llm.near_dedup import near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.periodic_runs import find_runs
from starloom.llm.substring_dedup import find_repeats
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.warc import read_archives, write_archives

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to seekable files, then describe what was read back."""
    manifest = write_token_files(table(spark, folder, "documents"), tokenizer(WORD_VOCABULARY), 2,
                                 space_starts_word=False)
    return read_token_files(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The exact histogram of encoded document lengths with totals for every context limit."""
    return length_histogram(encoded_lengths(table(spark, folder, "documents"),
                                            tokenizer(BYTE_VOCABULARY), space_starts_word=True))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = passages.find_passages(table(spark, folder, "documents").select("doc_id", "text"),
                                   table(spark, folder, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first)")
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates at a similarity of 0.85, and whether it stays."""
    return near_duplicates(table(spark, folder, "documents"), 85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the rest."""
    return find_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    docs = table(spark, folder, "documents")
    return quality.judge(docs, quality.fit_lines(docs, table(spark, folder, "labels")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, then describe the records read back from the archives."""
    return read_archives(write_archives(table(spark, folder, "pages"))).where("problem IS NULL") \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Format conversations, then describe the turns and masked text read back from the result."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                found = read_conversation(text)
                learned = "".join(unescape(text[s["first"]:s["last"]]) for s in row["spans"])
                rows.append((row["conv_id"], len(found), _sha256("".join(f"{r}\n{t}\n" for r, t in found)),
                             len(learned), _sha256(learned), len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [column.split()[0] for column in kind.split(", ")]
    return format_conversations(turns).mapInArrow(read, kind)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer(BYTE_VOCABULARY), 0).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that nothing was learned from, so accuracy can be measured there.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.where("NOT held_out"))
    return predict_languages(docs.select("doc_id", "text", "held_out"), model) \
        .select("row.doc_id", "row.held_out", "lang_pred", "score")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many runs each document holds, the one with most turns, and digests of all runs and of the words that stay."""
    most = F.expr("""aggregate(runs, CAST(NULL AS struct<start: long, length: long, period: long>), (best, run) ->
        IF(best IS NULL OR run.length * best.period > best.length * run.period, run, best))""")
    listed = F.expr("""concat_ws('', transform(runs, run ->
        concat(run.start, ',', run.length, ',', run.period, '\\n')))""")
    return find_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"))


def embedding_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of a table of labelled vectors."""
    return hard_negatives(vectors, "id % 100 = 0", id_col="vec_id", vector_col="embedding")
