import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tillstar.plans import erasure, forecast, nightly
from tillstar.plans import warehouse as wh
from tillstar.session import new_workspace
from tillstar.sources.tables import read_table, read_tables, retail_sources


def test_stages_wait_for_each_other_and_are_tried_twice():
    done = []

    def fails(times):
        def stage():
            done.append("try")
            if done.count("try") <= times:
                raise OSError("lost")
        return stage

    nightly.run_in_order([("a", fails(1)), ("b", lambda: done.append("b"))])
    assert done == ["try", "try", "b"]
    done.clear()
    with pytest.raises(nightly.StageFailed, match="a"):
        nightly.run_in_order([("a", fails(2)), ("b", lambda: done.append("b"))])
    assert done == ["try", "try"]


def test_a_night_run_again_changes_no_figure(spark, odd):
    targets = nightly.Targets.below(new_workspace(spark, "nights"))
    sources, lines = retail_sources(spark, odd), read_table(spark, odd, "case_reports")
    nightly.run_night(sources, lines.limit(0), targets, 1, wh.ETL_LOAD_TIME)
    first = {r.table_name: r for r in nightly.table_figures(spark, targets).collect()}
    assert first["statistics"].row_count == first["collection"].row_count == 0 < first["fact"].row_count
    assert len({(first[t].row_count, first[t].amount) for t in ("staging", "fact", "transactions")}) == 1
    figures = []
    for night in (1, 2, 3):  # a known night, and new ones that bring no purchase
        nightly.run_night(sources, lines, targets, night, wh.SECOND_LOAD_TIME)
        figures.append({r.table_name: r for r in nightly.table_figures(spark, targets).collect()})
    assert figures[0] == figures[1] == figures[2]
    assert figures[0] == first | {t: figures[0][t] for t in ("statistics", "collection")}
    assert figures[0]["statistics"].row_count == figures[0]["collection"].row_count == lines.count()


def test_no_table_names_an_erased_member(spark, odd):
    tables = read_tables(spark, odd, "members", "coupon_grants", "point_moves", "purchases")
    tables["staging"] = tables["purchases"].select("id", F.col("customer_id").alias("transaction_customer_id"), "transaction_amount")
    target = new_workspace(spark, "erasure")
    email = tables["members"].where("email is not null").orderBy("id").first().email
    requests = spark.createDataFrame([(f"\t{email.upper()} ",), (None,), ("nobody@example.org",)], "email string")
    touched = erasure.erase_members(tables, requests, target)
    gone = [r[0] for r in spark.read.parquet(f"{target}/erased").collect()]
    assert gone and {r.row_id for r in touched.where("table_name = 'members'").collect()} == set(gone)
    for name, column in (erasure.REMOVED | erasure.BLANKED).items():
        before, after = tables[name], spark.read.parquet(f"{target}/{name}")
        assert after.columns == before.columns and after.where(F.col(column).isin(gone)).count() == 0
        others = before.where(~F.coalesce(F.col(column).isin(gone), F.lit(False)))
        if name in erasure.REMOVED:
            assert after.exceptAll(others).count() == others.exceptAll(after).count() == 0
        else:
            assert others.exceptAll(after).count() == 0 and after.drop(column).exceptAll(before.drop(column)).count() == 0
            assert after.count() == before.count()


def test_forecast_beats_last_week_and_ignores_later_sales(spark):
    purchases = read_table(spark, sf_dir("sf0.1"), "purchases")
    found = {(r.shop_id, r.day): r.revenue for r in forecast.forecast_outlet_revenue(purchases).collect()}
    assert len(found) == 31 * len({shop for shop, _ in found}) and all(v is not None and 0 <= v < float("inf") for v in found.values())
    earlier = purchases.where("transaction_date < timestamp_ntz'2023-01-01'")
    assert found == {(r.shop_id, r.day): r.revenue for r in forecast.forecast_outlet_revenue(earlier).collect()}
    daily = purchases.dropDuplicates(["id"]).groupBy("shop_id", F.to_date("transaction_date").alias("day")).agg(F.sum("transaction_amount").cast("double").alias("sold"))
    sold = {(r.shop_id, r.day): r.sold for r in daily.collect()}
    last_week = {d.weekday(): d for d in (dt.date(2022, 12, 25) + dt.timedelta(days=i) for i in range(7))}
    error = sum(abs(v - sold.get(k, 0)) for k, v in found.items())
    plain = sum(abs(sold.get((shop, last_week[day.weekday()]), 0) - sold.get((shop, day), 0)) for shop, day in found)
    assert error <= 0.85 * plain, error / plain
    print("error against last week's figures:", error / plain)
