"""Restartable ingestion and CSV scanning on small files written here."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from starloom.session import new_run_dir
from starloom.sources.tables import TableStore
from starloom.streaming.ingest import IngestState, StreamSource, ingest_audit, reload_source, resumable_ingest

COLS = ("order_id", "note")


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _local_run(spark, purpose: str) -> str:
    import os
    run = new_run_dir(spark, purpose)
    os.makedirs(run, exist_ok=True)
    return run


def test_ingest_exactly_once_across_reruns_and_reload(spark):
    import os
    run = _local_run(spark, "test_ingest")
    arrivals = f"{run}/arrivals"
    os.makedirs(arrivals)
    _write(f"{arrivals}/f1.csv", "order_id,note\no1,a\no1,a\n")
    src = StreamSource("orders", arrivals, COLS)
    state = IngestState(TableStore(spark, f"{run}/state", fresh=True))
    assert resumable_ingest(spark, src, state).count() == 2
    assert resumable_ingest(spark, src, state).count() == 2
    _write(f"{arrivals}/f2.csv", "order_id,note\no2,b\n")
    rows = resumable_ingest(spark, src, state)
    assert sorted(r.source_file for r in rows.collect()) == ["f1.csv", "f1.csv", "f2.csv"]
    reloaded = reload_source(spark, {"orders": src}, "orders", state)
    assert reloaded.count() == 3
    with pytest.raises(ValueError):
        reload_source(spark, {"orders": src}, "unknown", state)
    assert reloaded.where(F.col("order_id") == "o2").count() == 1


def test_old_and_reordered_files_land_once(spark, tmp_path):
    arrivals = tmp_path / "late"
    arrivals.mkdir()
    (arrivals / "new.csv").write_text("a,b\n1,2\n")
    src = StreamSource("late", str(arrivals), ["a", "b"])
    state = IngestState(TableStore(spark, str(tmp_path / "late_store"), fresh=True))
    assert resumable_ingest(spark, src, state).count() == 1
    old = arrivals / "old.csv"
    old.write_text("extra,b,a\nx,4,3\n")
    month_ago = time.time() - 30 * 86400
    os.utime(old, (month_ago, month_ago))
    for _ in range(2):
        rows = resumable_ingest(spark, src, state).collect()
        assert sorted((r.a, r.b, r.source_file) for r in rows) == [("1", "2", "new.csv"), ("3", "4", "old.csv")]


def test_streamed_files_are_audited_once(spark, tmp_path):
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    src = StreamSource("orders", str(arrivals), COLS)
    state = IngestState(TableStore(spark, str(tmp_path / "state"), fresh=True))
    assert ingest_audit(spark, src, state).count() == 0
    (arrivals / "f1.csv").write_text('order_id,note\no1,"two\nlines"\no1,a\n')
    (arrivals / "f2.csv").write_text("order_id,note\n")
    for _ in range(2):
        resumable_ingest(spark, src, state)
    (arrivals / "f3.csv").write_text("note,order_id\nx,o3\n")
    resumable_ingest(spark, src, state)
    assert {tuple(r)[:4] for r in ingest_audit(spark, src, state).collect()} == {
        ("f1.csv", 2, 2, "COMPLETED"), ("f2.csv", 0, 0, "FAILED"), ("f3.csv", 1, 1, "COMPLETED")}
