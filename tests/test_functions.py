"""Scalar cleaning rules on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import (calendar_columns, clamp_count, clean_city, clean_state,
                                coerce_number, composite_key, map_region,
                                normalize_payment_type, null_tokens_to_null, parse_timestamp,
                                strip_text, surrogate_key)
from starloom.plans.reconcile import score_in_range


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_exact_only(spark):
    vals = ["NA", "", " NA", "null", "01310", None, "N/A ", "NaN"]
    assert one_col(spark, vals, lambda c: null_tokens_to_null("v")) == \
        [None, None, " NA", None, "01310", None, "N/A ", None]


def test_trim_all_unicode_white_space(spark):
    vals = ["\t São Paulo ", "　x\n", "\x1cy\x1f", "   ", None]
    assert one_col(spark, vals, strip_text) == ["São Paulo", "x", "y", "", None]


def test_city_default_fold_and_blank(spark):
    vals = ["\tSão Paulo ", None, "   ", "GOIÂNIA", "Łódź", "straße", "Ærø"]
    assert one_col(spark, vals, clean_city) == \
        ["sao paulo", "unknown", "", "goiania", "lodz", "strasse", "aero"]


def test_state_shape_and_region(spark):
    vals = ["sp", "S1", None, "ZZ", " rj\t", "São Paulo"]
    states = one_col(spark, vals, clean_state)
    assert states == ["SP", "XX", "XX", "ZZ", "RJ", "XX"]
    regions = one_col(spark, states, map_region)
    assert regions == ["sudeste", "unknown", "unknown", "unknown", "sudeste", "unknown"]


def test_numbers_lenient_and_rounded_away_from_zero(spark):
    vals = ["1.0", "1e2", "1,5", "inf", " 5 ", "-2.5", "2.675", "R$ 9.90", "abc", None]
    assert one_col(spark, vals, lambda c: coerce_number(c, "int")) == \
        [1, 100, None, None, 5, -3, 3, None, None, None]
    assert one_col(spark, ["2.675", "0.125", "-0.125"], lambda c: coerce_number(c, "decimal(10,2)")) == \
        [Decimal("2.68"), Decimal("0.13"), Decimal("-0.13")]


def test_timestamps_per_row(spark):
    vals = ["2018-01-02 03:04:05", "2018-01-03", "2018", "2018-02-30 00:00:00",
            "31/12/2023 10:00", "2018-01-02T03:04:05", "words"]
    assert one_col(spark, vals, parse_timestamp) == [
        dt.datetime(2018, 1, 2, 3, 4, 5), dt.datetime(2018, 1, 3), None, None, None,
        dt.datetime(2018, 1, 2, 3, 4, 5), None]


def test_payment_type_normalisation_is_idempotent(spark):
    vals = ["Boleto", "ticket", "pix", None, " CREDIT_card ", "not_defined"]
    once = one_col(spark, vals, normalize_payment_type)
    assert once == ["ticket", "ticket", "not_defined", "not_defined", "credit_card", "not_defined"]
    assert one_col(spark, once, normalize_payment_type) == once


def test_score_flag(spark):
    assert one_col(spark, [1, 5, 0, 9, None], score_in_range, "int") == [True, True, False, False, False]


def test_clamp_installments(spark):
    assert one_col(spark, [-1, None, 0, 3], lambda c: clamp_count(c, 0), "int") == [0, 0, 0, 3]


def test_calendar_iso_week_beside_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2018, 12, 31),)], "d date")
    rows = df.select(*calendar_columns(F.col("d"))).collect()
    assert (rows[0].day_of_week, rows[0].week_of_year, rows[0].year, rows[0].is_weekend) == (7, 52, 2017, True)
    assert (rows[1].day_of_week, rows[1].week_of_year, rows[1].year, rows[1].is_weekend) == (1, 1, 2018, False)
    assert rows[0].natural_key == 20170101


def test_keys_are_stable_and_null_visible(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("o1", None)], "a string, b string")
    out = df.select(surrogate_key("t", "a", "b").alias("k"), composite_key("a", "b").alias("n")).collect()
    keys = [r.k for r in out]
    assert len(set(keys)) == 3
    assert all(len(k) == 36 and k.count("-") == 4 for k in keys)
    assert out[2].n is None
    again = df.repartition(3).select(surrogate_key("t", "a", "b").alias("k")).collect()
    assert sorted(r.k for r in again) == sorted(keys)


def test_fractions_of_a_second_only_where_allowed(spark):
    times = spark.createDataFrame([("2023-01-02 03:04:05.6",), ("2023-01-02 03:04:05",), ("2023-02-30",)], "t string")
    plain, exact = (times.select(parse_timestamp("t", fractions=f)).collect() for f in (False, True))
    assert [r[0] is None for r in plain] == [True, False, True] and [r[0] is None for r in exact] == [False, False, True]
