"""Exactly-once, restartable ingestion of arriving CSV files.

Structured Streaming's file source lists a folder's new files under a
checkpoint, and each batch of them is written to a Parquet folder named
after the batch. A batch that was interrupted is repeated with the same files
and replaces its folder, so after any sequence of runs, stops and
restarts every record of every arrived file is staged exactly once, and a
committed file is never read again. Each run takes the files not yet
committed and stops when none remain (``availableNow``).

Reloading a source starts a new checkpoint *and* a new output folder and
then switches the source's pointer to them in one commit, so progress and
staged rows are discarded together; nothing is deleted in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.profile import union_all
from starloom.sources.csv import csv_reader, scan_csv
from starloom.sources.tables import TableStore, read_if_any


@dataclass(frozen=True)
class StreamSource:
    """A folder of arriving CSV files with one header layout."""

    name: str
    folder: str
    columns: Sequence[str]
    multiline: bool = True


FILES = "path string, modificationTime timestamp, length long, content binary"


def _land(src: StreamSource, files: DataFrame, folder: str, ledger: str) -> None:
    """Write the records of some files to ``folder`` and each file's number of records to ``ledger``.

    Both replace what an interrupted run of the same batch left there, so a repeated batch counts once. Columns are found by header name, so files are read together only where their headers agree.
    """
    spark = files.sparkSession
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in files.select("path").collect():
        layouts.setdefault(tuple(csv_reader(spark, src.multiline).csv(row.path).columns), []).append(row.path)
    if layouts:
        union_all([scan_csv(spark, paths, src.columns, src.multiline, with_file=True)
                   for paths in layouts.values()]).write.mode("overwrite").parquet(folder)
        records = csv_reader(spark, src.multiline).csv([path for paths in layouts.values() for path in paths]) \
            .groupBy(F.col("_metadata.file_name").alias("source_file")).agg(F.count("*").alias("n"))
        names = spark.createDataFrame([(path.rsplit("/", 1)[-1],) for paths in layouts.values() for path in paths],
                                      "source_file string")
        names.join(records, "source_file", "left").select(
            "source_file", F.coalesce("n", F.lit(0)).cast("long").alias("rows_expected")) \
            .write.mode("overwrite").parquet(ledger)


def run_once(spark: SparkSession, src: StreamSource, output: str, checkpoint: str) -> None:
    """Stage every file not yet committed, however old it is, then stop."""
    arrived = spark.readStream.format("binaryFile").schema(FILES).option("maxFileAge", "36500d") \
        .load(src.folder).select("path")
    query = (arrived.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda files, batch: _land(src, files, f"{output}/batch={batch}", f"{output}_ledger/batch={batch}"))
             .trigger(availableNow=True).queryName(f"ingest_{src.name}_{uuid.uuid4().hex[:8]}")
             .start())
    query.awaitTermination()


class IngestState:
    """Where each source's current checkpoint and output live.

    Kept as a commit log (one pointer per source) in a table store, so a
    reload switches both locations atomically.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def locations(self, source: str) -> tuple[str, str] | None:
        segs = self.store.current().get(source)
        if not segs:
            return None
        return f"{self.store.root}/{segs[0]}", f"{self.store.root}/{segs[1]}"

    def start_generation(self, source: str) -> tuple[str, str]:
        gen = uuid.uuid4().hex
        return f"{source}/{gen}/checkpoint", f"{source}/{gen}/output"

    def switch(self, source: str, checkpoint_rel: str, output_rel: str) -> None:
        self.store.commit({source: [checkpoint_rel, output_rel]})


def resumable_ingest(spark: SparkSession, src: StreamSource, state: IngestState) -> DataFrame:
    """Stage the source's new files and return everything staged for it."""
    loc = state.locations(src.name)
    if loc is None:
        ck, out = state.start_generation(src.name)
        state.switch(src.name, ck, out)
        loc = state.locations(src.name)
    checkpoint, output = loc
    run_once(spark, src, output, checkpoint)
    return staged_rows(spark, src, state)


def reload_source(spark: SparkSession, sources: Mapping[str, StreamSource], name: str,
                  state: IngestState) -> DataFrame:
    """Discard a source's progress and staged rows together and load it again.

    An unknown name raises and changes nothing. The new generation becomes
    current only after its load has finished.
    """
    if name not in sources:
        raise ValueError(f"unknown source {name!r}; known: {sorted(sources)}")
    src = sources[name]
    ck, out = state.start_generation(name)
    run_once(spark, src, f"{state.store.root}/{out}", f"{state.store.root}/{ck}")
    state.switch(name, ck, out)
    return staged_rows(spark, src, state)


def staged_rows(spark: SparkSession, src: StreamSource, state: IngestState) -> DataFrame:
    """The source's staged rows (only files the sink has committed)."""
    loc = state.locations(src.name)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*src.columns, "source_file")])
    if loc is None:
        return spark.createDataFrame([], schema)
    return read_if_any(spark, loc[1], schema).select(*schema.names)


def ingest_audit(spark: SparkSession, src: StreamSource, state: IngestState) -> DataFrame:
    """Per streamed file: its records, how many of them are staged, and its status, as ``load_audit`` reports them."""
    loc = state.locations(src.name)
    counts = "source_file string, rows_expected long"
    ledger = read_if_any(spark, f"{loc[1]}_ledger", counts) if loc else spark.createDataFrame([], counts)
    staged = staged_rows(spark, src, state).groupBy("source_file").agg(F.count("*").alias("rows_loaded"))
    files = ledger.groupBy("source_file").agg(F.sum("rows_expected").alias("rows_expected")) \
        .join(staged, "source_file", "left").withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0)))
    error = F.when(F.col("rows_expected") == 0, "header only, no records") \
        .when(F.col("rows_loaded") != F.col("rows_expected"), "not all records are staged")
    return files.select("source_file", "rows_expected", "rows_loaded",
                        F.when(error.isNull(), "COMPLETED").otherwise("FAILED").alias("status"),
                        error.alias("error_message"))
