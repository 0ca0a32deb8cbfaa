"""Quality reports as JSON documents: save one per job, read a folder back.

A report is a one-row DataFrame; saving it is a Spark write of that row to
``<folder>/<job_name>.json``, so the folder may live on any file system the
cluster reads. Reading takes every ``*.json`` under the folder, written on
one line or indented over many, with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.quality import REPORT_SCHEMA

STORED_REPORT_SCHEMA = T.StructType(
    [REPORT_SCHEMA["job_name"], T.StructField("generated_at", T.TimestampType())]
    + [f for f in REPORT_SCHEMA.fields if f.name != "job_name"])


def report_path(folder: str, job_name: str) -> str:
    return f"{folder.rstrip('/')}/{job_name}.json"


def save_report(report: DataFrame, folder: str, job_name: str | None = None) -> str:
    """Write a one-row report as one JSON document; return its status.

    The report is computed once, by the write; the status is read back from
    the saved document.
    """
    if job_name is None:
        job_name = report.select("job_name").first()[0]
    path = report_path(folder, job_name)
    stamped = report.select("job_name", F.current_timestamp().alias("generated_at"),
                            *[c for c in report.columns if c != "job_name"])
    stamped.coalesce(1).write.mode("overwrite").json(path)
    saved = report.sparkSession.read.schema(STORED_REPORT_SCHEMA).json(path)
    return saved.select("status").first()[0]


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All saved reports under ``folder``: file_name plus the report fields.

    ``generated_at`` is dropped; maps keep their keys, -1 entries and zeros.
    """
    raw = spark.read.schema(STORED_REPORT_SCHEMA).option("multiLine", True) \
        .json(f"{folder.rstrip('/')}/*.json")
    path = F.col("_metadata.file_path")
    file_name = F.regexp_extract(path, r"([^/]+\.json)(/[^/]*)?$", 1)
    return raw.select(file_name.alias("file_name"),
                      *[F.col(f.name) for f in REPORT_SCHEMA.fields])
