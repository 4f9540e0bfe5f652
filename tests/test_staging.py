
from tillstar.plans import staging
from tests.conftest import assert_matches_sql


def test_transaction_details_matches_sql(spark, sf01):
    assert_matches_sql(staging.transaction_details_query(spark, sf01), staging.TRANSACTION_DETAILS_SQL, sf01)


def test_staging_rows_matches_sql(spark, sf01):
    assert_matches_sql(staging.staging_rows_query(spark, sf01), staging.STAGING_ROWS_SQL, sf01)


def test_staging_ids_matches_sql_on_odd_rows(spark, odd):
    assert_matches_sql(staging.staging_ids_query(spark, odd), staging.STAGING_IDS_SQL, odd)


def test_staging_preview_matches_sql(spark, sf01):
    assert_matches_sql(staging.staging_preview_query(spark, sf01), staging.STAGING_PREVIEW_SQL, sf01)


def test_sql_transform_queries_a_named_frame(spark):
    from tillstar.operators.relational import sql_transform
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    out = sql_transform(df, "tiny_rows", "SELECT v FROM tiny_rows WHERE id = 2").collect()
    assert [r["v"] for r in out] == ["b"]


def test_purchases_not_staged_matches_sql(spark, odd):
    assert_matches_sql(staging.purchases_not_staged_query(spark, odd), staging.PURCHASES_NOT_STAGED_SQL, odd)


def test_not_staged_plus_staged_is_every_purchase(spark, sf01):
    not_staged = sum(r["purchases"] for r in staging.purchases_not_staged_query(spark, sf01).collect())
    staged = staging.transaction_details_query(spark, sf01).count()
    distinct = spark.read.parquet(f"{sf01}/purchases.parquet").select("id").distinct().count()
    assert not_staged + staged == distinct
