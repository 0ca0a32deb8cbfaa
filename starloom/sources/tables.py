"""Stored tables: staged Parquet inputs and versioned, atomically published outputs.

Parquet folders have no transactions, so a table here is a list of
immutable segment folders named by an append-only commit log. A write goes
to a fresh segment that no reader sees; one commit record then makes it
current. Publishing several tables is one commit, so readers see all of
them change together or none. Nothing is ever rewritten in place, so a
failed or refused write leaves the previous contents readable.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import null_tokens_to_null


def read_staged(spark: SparkSession, folder: str, table: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with NULL markers turned into NULL.

    Only the requested columns are read (the projection reaches the scan).
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    cols = list(columns) if columns is not None else df.columns
    return df.select(*[null_tokens_to_null(c).alias(c) for c in cols])


def stream_staged(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The same table as a stream of arriving files, however old they are."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    pattern = path.removesuffix("parquet") + "[p]arquet"  # a stream reads a single file only by a pattern
    df = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "36500d").parquet(pattern)
    return df.select(*[null_tokens_to_null(c).alias(c) for c in df.columns])


def read_if_any(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A Parquet folder's rows; none while nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def staged_has_rows(spark: SparkSession, folder: str, table: str) -> bool:
    """True when the staged table holds a row; reads one row of the raw scan."""
    return not spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").isEmpty()


class EmptyInputError(ValueError):
    """Raised when a write is asked to store no rows."""


COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("segments", T.ArrayType(T.StringType())),
    T.StructField("schema", T.StringType()),
])


class TableStore:
    """Versioned tables under one root folder, published through a commit log.

    Layout: ``<root>/<table>/<segment>/part-*.parquet`` for data and
    ``<root>/_commits/`` for the log. A table's contents are the segments
    named by its newest commit record; an empty list means emptied.
    """

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh``: the caller just created ``root``, so no log exists yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, str] = {}
        self._no_log = fresh

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def current_entries(self) -> dict[str, tuple[list[str], str | None]]:
        """Newest (segments, schema JSON) per table: a small read of the log."""
        if self._no_log:
            return {}
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)
            newest = log.groupBy("table").agg(
                F.max_by(F.struct("segments", "schema"), F.struct("seq", "commit_id")).alias("e"))
            return {r["table"]: (list(r["e"]["segments"] or []), r["e"]["schema"])
                    for r in newest.collect()}
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}

    def current(self) -> dict[str, list[str]]:
        """Newest segment list per table."""
        return {t: segs for t, (segs, _) in self.current_entries().items()}

    def exists(self, table: str) -> bool:
        return table in self.current_entries()

    def read(self, table: str) -> DataFrame | None:
        """The table's current contents, or None if it was never written."""
        entry = self.current_entries().get(table)
        if entry is None:
            return None
        segs, schema = entry
        if not segs:
            if schema is None:
                return None
            return self.spark.createDataFrame([], T.StructType.fromJson(json.loads(schema)))
        return self.spark.read.parquet(*[f"{self.root}/{table}/{s}" for s in segs])

    def count(self, table: str) -> int:
        df = self.read(table)
        return 0 if df is None else df.count()

    def write_segment(self, table: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new, unpublished segment; return its name and rows.

        The row count is observed during the write, so the data is computed
        and scanned once. Ids and keys are hexadecimal text, which Zstandard
        halves and the default codec leaves as it is.
        """
        seg = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"rows_{seg.replace('-', '_')}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")) \
            .write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.root}/{table}/{seg}")
        self._schemas[table] = df.schema.json()
        return seg, int(obs.get["rows"])

    def read_segment(self, table: str, segment: str) -> DataFrame:
        """The rows of one segment, published or not."""
        schema = T.StructType.fromJson(json.loads(self._schemas[table])) if table in self._schemas else None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{table}/{segment}")

    def commit(self, changes: Mapping[str, Sequence[str]]) -> None:
        """Make new segment lists current for several tables at once."""
        unknown = [t for t in changes if t not in self._schemas]
        known = self.current_entries() if unknown else {}
        cid = uuid.uuid4().hex
        seq = time.time_ns()
        rows = []
        for t, segs in changes.items():
            schema = self._schemas.get(t) or (known[t][1] if t in known else None)
            rows.append((cid, seq, t, list(segs), schema))
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").json(self.log_path)
        self._no_log = False

    def overwrite(self, table: str, df: DataFrame) -> int:
        """Replace the table's contents; refuse empty input, keeping the old."""
        seg, rows = self.write_segment(table, df)
        if rows == 0:
            raise EmptyInputError(f"refusing to overwrite {table} with no rows")
        self.commit({table: [seg]})
        return rows

    def append(self, table: str, df: DataFrame) -> int:
        """Add rows to the table; refuse empty input, adding nothing."""
        seg, rows = self.write_segment(table, df)
        if rows == 0:
            raise EmptyInputError(f"refusing to append no rows to {table}")
        self.commit({table: self.current().get(table, []) + [seg]})
        return rows

    def empty(self, tables: Sequence[str]) -> None:
        """Empty tables in one commit; earlier segments stay on disk, unread."""
        self.commit({t: [] for t in tables})

    def path_of(self, table: str) -> list[str]:
        return [f"{self.root}/{table}/{s}" for s in self.current().get(table, [])]


def conform_to(df: DataFrame, schema: T.StructType,
               defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Bind columns by name into ``schema`` order; omitted ones take defaults.

    A column of ``df`` not in the schema is an error, as is a missing one
    without a default (its default is NULL only when listed as None).
    """
    defaults = dict(defaults or {})
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")
    missing = [f.name for f in schema.fields if f.name not in df.columns and f.name not in defaults]
    if missing:
        raise ValueError(f"columns without a default are missing: {missing}")
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
    return df.select(*cols)
