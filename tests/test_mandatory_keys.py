"""Items without a mandatory dimension key stop every job that reads the fact."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.functions.text import clean_city
from starloom.plans import facts
from starloom.plans.warehouse import build_warehouse, store_star


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    """The reconciled tables, less one product that was sold."""
    st = jobs.Staged(spark, sf001)
    st.store(*jobs.STAR_JOBS)
    sold = st.rcl("order_items").groupBy("product_id").count().orderBy("count", "product_id").first()[0]
    tables = {entity: st.rcl(entity) for entity in jobs.STAR_JOBS}
    tables["products"] = tables["products"].where(f"product_id != '{sold}'")
    return tables.__getitem__


def test_a_missing_product_is_named_and_counted(spark, cleaned):
    star = store_star(cleaned, jobs.run_store(spark, "gap")[1], jobs.LOAD_DATE)
    facts.require_members(star.tables["fact_sale_item"].limit(0), star.tables)
    with pytest.raises(facts.UnresolvedKeys, match=r"\{'dim_product': 1\}"):
        facts.require_members(star.tables["fact_sale_item"], star.tables)


def test_a_missing_product_blocks_publishing_and_keeps_the_previous_star(spark, sf001, cleaned):
    run, store = jobs.run_store(spark, "gap_build")
    store.overwrite("fact_sale_item", spark.createDataFrame([("before",)], "natural_key string"))
    status = build_warehouse(spark, cleaned, store, jobs.LOAD_DATE, f"{run}/reports").collect()
    assert {(r.status, r.rows, r.report_status) for r in status} == {("FAILED", None, None)} and len(status) == 6
    assert [tuple(r) for r in store.read("fact_sale_item").collect()] == [("before",)]


@pytest.mark.parametrize("report", ["sales_by_region_year", "geo_rollup", "allocate_payment"])
def test_reports_fail_on_a_missing_product(spark, sf001, cleaned, monkeypatch, report):
    monkeypatch.setattr(jobs.Staged, "rcl", lambda self, entity: cleaned(entity))
    with pytest.raises(facts.UnresolvedKeys, match="dim_product"):
        getattr(jobs, report)(spark, sf001)


def test_dotted_capital_folds_to_plain_letters(spark):
    df = spark.createDataFrame([("İstanbul",), (" São Paulo ",), (None,)], "city string")
    assert [r[0] for r in df.select(clean_city("city")).collect()] == ["istanbul", "sao paulo", "unknown"]
