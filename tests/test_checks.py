import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.operators.contracts import (ContractViolation, apply_defaults, assert_no_violations,
                                          check_foreign_keys, check_lengths, check_unique, insert_rows)
from tillstar.plans import checks as c
from tillstar.schemas import CONTRACTS, warehouse_schemas
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (c.not_null_violations_query, c.NOT_NULL_VIOLATIONS_SQL),
    (c.unique_violations_query, c.UNIQUE_VIOLATIONS_SQL),
    (c.foreign_key_violations_query, c.FOREIGN_KEY_VIOLATIONS_SQL),
    (c.type_violations_query, c.TYPE_VIOLATIONS_SQL),
    (c.operational_contract_check_query, c.OPERATIONAL_CONTRACT_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_sql(spark, query, sql, folder):
    path = sf_dir(folder)
    assert_matches_sql(query(spark, path), sql, path)


def test_unique_exempts_null_keys(spark):
    # Two equal complete profiles and two equal profiles holding a NULL.
    df = spark.createDataFrame([("f", "30s"), ("f", "30s"), ("m", None), ("m", None)], "g string, a string")
    rows = check_unique(df, "dim_customers", ["g", "a"]).collect()
    assert [(r["g"], r["a"], r["copies"]) for r in rows] == [("f", "30s", 2)]


def test_foreign_key_ignores_null_and_reports_unknown(spark):
    child = spark.createDataFrame([(1, None), (2, 7), (3, 99)], "id long, coupon_id long")
    parent = spark.createDataFrame([(7,)], "id long")
    tables = {"purchases": child, "offers": parent}
    rows = check_foreign_keys(tables, {"purchases": {"coupon_id": "offers"}, "offers": {}}).collect()
    assert [tuple(r) for r in rows] == [("purchases", 3, "coupon_id", 99)]


def test_warehouse_check_finds_each_fault(spark):
    # Made-up tables: a doubled company name, two profiles with a NULL, an unknown shop company and fact shop, a long text.
    schemas = warehouse_schemas()

    def rows(table, *values):
        names = schemas[table].fieldNames()
        return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schemas[table])

    tables = {t: rows(t) for t in schemas if t.startswith("dim_")}
    tables["dim_companies"] = rows("dim_companies", *[{"id": i, "company_name": n} for i, n in ((1, "a"), (2, "a"), (3, "b"))])
    tables["dim_customers"] = rows("dim_customers", {"id": 1, "customer_gender": "f"}, {"id": 2, "customer_gender": "f"})
    tables["dim_shops"] = rows("dim_shops", {"id": 1, "shop_name": "s", "shop_location": "x", "company_id": 9})
    tables["fact"] = rows("fact_transactions_details", {"id": 1, "company_id": 3, "shop_id": 1, "payment_method": "p" * 61},
                          {"id": 2, "company_id": 3, "shop_id": 5, "payment_method": "p" * 60})
    found = {(r["table_name"], r["rule"]): (r["checked"], r["violations"])
             for r in c.warehouse_violation_counts(tables).collect()}
    assert len(found) == 13
    assert {k: v for k, v in found.items() if v != (0, 0)} == {
        ("dim_companies", "natural_key"): (3, 2), ("dim_shops", "natural_key"): (1, 0),
        ("dim_shops", "company_id"): (1, 1), ("fact", "company_id"): (2, 0), ("fact", "shop_id"): (2, 1),
        ("fact", "payment_method"): (2, 1)}


def test_lengths_count_characters_not_bytes(spark):
    ok, bad = "券" * 60, "券" * 61
    df = spark.createDataFrame([(1, ok), (2, bad)], "id long, coupon_name string")
    rows = check_lengths(df, "offers", {"coupon_name": 60}).collect()
    assert [(r["row_id"], r["length"]) for r in rows] == [(2, 61)]


def test_defaults_fill_only_omitted_columns(spark):
    omitted = spark.createDataFrame([(1,)], "id long")
    given_null = spark.createDataFrame([(1, None)], "id long, collect_point boolean")
    now = F.lit(dt.datetime(2023, 2, 1)).cast("timestamp_ntz")
    assert apply_defaults(omitted, CONTRACTS["purchases"], now).first()["collect_point"] is True
    assert apply_defaults(given_null, CONTRACTS["purchases"], now).first()["collect_point"] is None


def test_insert_rows_numbers_in_order_and_applies_defaults(spark):
    rows = spark.createDataFrame(
        [(30, "b", "d", 10, 100, dt.date(2022, 1, 1), dt.date(2022, 2, 1), 1),
         (10, "a", "d", 10, 100, dt.date(2022, 1, 1), dt.date(2022, 2, 1), 1),
         (20, "a", "d", 10, 100, dt.date(2022, 1, 1), dt.date(2022, 2, 1), 1)],
        "src long, coupon_name string, description string, coupon_value int, points_required int, "
        "valid_start date, valid_until date, company_id long")
    out = insert_rows(rows, CONTRACTS["offers"], "2023-02-01 00:00:00", order_by="src").orderBy("id").collect()
    assert [(r["id"], r["coupon_name"]) for r in out] == [(1, "a"), (2, "a"), (3, "b")]
    assert all(r["is_expired"] is False and r["created_at"] == dt.datetime(2023, 2, 1) for r in out)


def test_load_fails_on_violations(spark):
    counts = spark.createDataFrame([("purchases", "unique", 3)], "table_name string, rule string, violations long")
    with pytest.raises(ContractViolation):
        assert_no_violations(counts)


def test_decimal_range_rounds_then_checks_precision(spark):
    from tillstar.operators.contracts import check_decimal_range
    df = spark.createDataFrame([(1, "1.005"), (2, "999999.995")], "id long, amount string").withColumn(
        "amount", F.col("amount").cast("decimal(12,3)"))
    assert [r["row_id"] for r in check_decimal_range(df, "purchases", "amount", 8, 2).collect()] == [2]
    assert str(df.where("id = 1").select(F.col("amount").cast("decimal(8,2)")).first()[0]) == "1.01"


def test_reset_refuses_tables_of_another_shape(spark, tmp_path):
    # Made-up tables: as declared, but for purchases whose amount is text.
    for name in c.OPERATIONAL_TABLES:
        rows = spark.createDataFrame([], CONTRACTS[name].schema)
        if name == "purchases":
            rows = rows.withColumn("transaction_amount", F.col("transaction_amount").cast("string"))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="purchases"):
        c.reset_tables_query(spark, str(tmp_path))
