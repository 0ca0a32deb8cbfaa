"""Keep-first determinism, duplicate counting and the quality report rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators.dedup import keep_first, latest_per_key
from starloom.operators.profile import duplicate_counts
from starloom.operators.quality import QualitySuite, SideRules, dq_report, scorecard


def test_keep_first_same_winner_any_order(spark):
    rows = [("u1", "sul", "b"), ("u1", "norte", None), ("u1", "norte", "a"), ("u2", None, "z"),
            ("u2", "x", "z")]
    df = spark.createDataFrame(rows, "k string, region string, city string")
    expected = {("u1", "norte", "a"), ("u2", "x", "z")}
    for parts in (1, 3, 7):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        got = {tuple(r) for r in keep_first(shuffled, ["k"], ["region", "city"]).collect()}
        assert got == expected


def test_latest_per_key_later_entry_wins_tie(spark):
    rows = [("f", 1, 10, "RUNNING"), ("f", 2, 10, "COMPLETED"), ("g", 1, 5, "FAILED")]
    df = spark.createDataFrame(rows, "f string, t int, seq int, status string")
    out = {r.f: r.status for r in latest_per_key(df.select("f", "seq", "t", "status"), ["f"], "seq", ["t"]).collect()}
    assert out == {"f": "COMPLETED", "g": "FAILED"}


def test_duplicates_treat_null_keys_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    row = duplicate_counts(df, "t", ["a", "b"]).first()
    assert row.key_duplicates == 1 and row.exact_duplicates == 1


def _suite(ranges=None, allowed=None, extra=None):
    return QualitySuite("dq_dim_test", "dim_test",
                        source=SideRules(required=("k", "absent"), key=("k",)),
                        transformed=SideRules(required=("k",), key=("k",), allowed=allowed or {},
                                              ranges=ranges or {}),
                        extra=extra or {})


def test_report_domain_violation_alone_is_ok(spark):
    df = spark.createDataFrame([("a", "SP"), ("b", "ZZ")], "k string, state string")
    rep = dq_report(_suite(allowed={"state": ["SP"]}), df, df, df).first()
    assert rep.status == "OK"
    assert rep.transformed_checks.domain_violations == {"state": 1}
    assert rep.source_checks.null_required == {"k": 0, "absent": -1}


def test_report_warns_on_count_mismatch_and_blanks(spark):
    src = spark.createDataFrame([("a",), (" ",), ("c",)], "k string")
    rep = dq_report(_suite(), src, src, src.limit(1)).first()
    assert rep.status == "WARNING"
    assert rep.counts.transformed_to_loaded_delta == -2
    assert rep.transformed_checks.empty_required == {"k": 1}


def _report_rows(spark, rows, loaded, extra):
    df = spark.createDataFrame([(f"k{i}",) for i in range(rows)], "k string")
    ld = spark.createDataFrame([(f"k{i}",) for i in range(loaded)], "k string")
    ex = {"penalty": (lambda: F.col("k") == "k0")} if extra else {}
    return dq_report(_suite(extra=ex), df, df, ld).withColumn("file_name", F.lit("x.json"))


def test_consistency_rules(spark):
    cases = [(10, 8, False, Decimal("80.00")), (10, 12, False, Decimal("100.00")),
             (10, 8, True, Decimal("90.00"))]
    for rows, loaded, extra, expected in cases:
        card = scorecard(_report_rows(spark, rows, loaded, extra)).first()
        assert card.consistency_pct == expected
        assert card.completeness_pct == Decimal("100.00")
        assert card.validity_pct is None
        assert card.table_type == "dimension"
