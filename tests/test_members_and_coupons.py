import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_views, sf_dir
from tillstar.operators.contracts import ContractViolation
from tillstar.plans import checks, coupons, members, points, quarantine
from tillstar.plans import warehouse as wh
from tillstar.session import new_workspace
from tillstar.sources.tables import read_table, read_tables


def test_merged_tables_name_kept_members_only(spark, odd):
    tables = read_tables(spark, odd, "members", *members.MOVED_TABLES)
    target = new_workspace(spark, "merge")
    people = members.run_member_merge(tables, target)
    gone = spark.read.parquet(f"{target}/member_map").where("old_id != kept_id")
    assert gone.count() == tables["members"].count() - people.count() > 0
    for name in members.MOVED_TABLES:
        moved = spark.read.parquet(f"{target}/{name}")
        assert moved.join(gone, F.col("customer_id") == F.col("old_id"), "left_semi").count() == 0
        assert moved.drop("customer_id").exceptAll(tables[name].drop("customer_id")).count() == 0 and moved.count() == tables[name].count()


def test_quarantined_load_leaves_sound_rows_only(spark, odd):
    """What passes keeps every contract but unique ids, and the warehouse is that of the passing rows."""
    tables = checks.operational_tables(spark, odd)
    with pytest.raises(ContractViolation):
        checks.check_before_load(tables)
    target = new_workspace(spark, "passing")
    quarantine.run_quarantined_load(tables, target, f"{target}-aside", 1, wh.ETL_LOAD_TIME)
    aside = {t: spark.read.parquet(f"{target}-aside/{t}") for t in tables}
    sound = {t: quarantine.passing_rows(rows, aside[t]) for t, rows in tables.items()}
    broken = checks.violation_counts(sound).where("violations > 0 and rule != 'unique'").collect()
    assert broken == []
    plain = new_workspace(spark, "plain")
    wh.run_transaction_etl(sound, plain, 1, wh.ETL_LOAD_TIME)
    a, b = (wh.read_table_current(spark, t, wh.FACT_TABLE) for t in (target, plain))
    assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0


def test_faults_spread_to_any_depth(spark):
    tables = {t: spark.createDataFrame([], c.schema) for t, c in quarantine.CONTRACTS.items()}

    def rows(table, *given):
        schema = quarantine.CONTRACTS[table].schema
        filler = {"LongType()": 1, "IntegerType()": 1, "StringType()": "x", "BooleanType()": True}
        full = [{f.name: filler.get(str(f.dataType)) for f in schema} | g for g in given]
        tables[table] = spark.createDataFrame(full, schema)

    rows("merchants", {"id": 1}, {"id": 2, "company_name": None})
    rows("outlets", {"id": 1, "company_id": 1}, {"id": 2, "company_id": 2}, {"id": 3, "company_id": 9})
    rows("members", {"id": 1}, {"id": 2, "email": "x" * 61})
    rows("coupon_grants", {"id": 1, "customer_id": 1}, {"id": 2, "customer_id": 2}, {"id": 3, "customer_id": 5})
    aside = quarantine.set_aside(tables, new_workspace(spark, "aside"))
    assert {(t, r["row_id"], r["reason"]) for t, found in aside.items() for r in found.collect()} == {
        ("merchants", 2, "missing"), ("outlets", 2, "parent_aside"), ("outlets", 3, "no_parent"), ("members", 2, "too_long"),
        ("coupon_grants", 2, "parent_aside"), ("coupon_grants", 3, "no_parent")}


def test_coupon_use_is_predicted_better_than_by_its_share(spark, sf01):
    got = {r["purchase_id"]: r["probability"] for r in coupons.coupon_use_prediction_query(spark, sf01).collect()}
    con = duck_views(sf01)
    rows = "(SELECT DISTINCT * FROM purchases WHERE coupon_id IN (SELECT id FROM offers))"
    outcomes = con.execute(f"SELECT id, CAST(coupon_used AS INTEGER) FROM {rows} WHERE transaction_date >= TIMESTAMP '2022-11-01'").fetchall()
    share = con.execute(f"SELECT avg(CAST(coupon_used AS INTEGER)) FROM {rows} WHERE transaction_date < TIMESTAMP '2022-11-01'").fetchone()[0]
    assert got.keys() == {i for i, _ in outcomes} and all(0 <= p <= 1 for p in got.values())
    assert sum((got[i] - y) ** 2 for i, y in outcomes) <= 0.95 * sum((share - y) ** 2 for _, y in outcomes)


def test_outcomes_of_scored_purchases_change_no_probability(spark):
    tables = read_tables(spark, sf_dir("sf0.001"), "purchases", "offers")
    late = F.col("transaction_date") >= F.lit("2022-11-01").cast("timestamp_ntz")
    turned = tables["purchases"].withColumn("coupon_used", F.when(late, ~F.col("coupon_used")).otherwise(F.col("coupon_used")))
    a, b = (sorted(map(tuple, coupons.predict_coupon_use(p, tables["offers"]).collect())) for p in (tables["purchases"], turned))
    assert a == b
    no_past = coupons.predict_coupon_use(tables["purchases"].where(late), tables["offers"])
    assert {r["probability"] for r in no_past.collect()} == {0.5}


def test_outstanding_points_equal_positive_balances(spark, sf01):
    moves = read_table(spark, sf01, "point_moves")
    balance = F.greatest(F.sum("point_amount"), F.lit(0)).alias("b")
    positive = moves.groupBy("customer_id").agg(balance).agg(F.sum("b")).first()[0]
    assert points.points_liability_by_month(moves).agg(F.sum("outstanding")).first()[0] == positive
