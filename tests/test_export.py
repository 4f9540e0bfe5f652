import json

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillstar.functions import json as json_functions
from tillstar.functions.json import json_to_rows, rows_to_json
from tillstar.plans import export, staging
from tillstar.schemas import ANALYTICS_TRANSACTIONS, STAGING_COLUMNS
from tillstar.sources.tables import retail_sources
from tests.conftest import assert_matches_sql, sf_dir


def test_staging_export_equals_staging(spark, sf01):
    assert_matches_sql(export.staging_export_query(spark, sf01), export.STAGING_EXPORT_SQL, sf01)


def test_staging_json_decodes_back(spark, odd):
    encoded = staging.staging_json_query(spark, odd)
    back = json_to_rows(encoded, "json", ANALYTICS_TRANSACTIONS, keep=["id"], ok_col="ok")
    assert back.where(~F.col("ok")).count() == 0
    assert_matches_sql(back.drop("json", "ok"), staging.STAGING_ROWS_SQL, odd)


def test_json_keeps_decimals_dates_and_nulls(spark):
    df = spark.createDataFrame([(40, "2022-01-01", None)], "a int, d string, o string").select(
        F.col("a").cast("decimal(8,2)").alias("amount"), F.col("d").cast("date").alias("day"), "o")
    obj = json.loads(df.select(rows_to_json(df)).first()[0])
    assert obj == {"amount": "40.00", "day": "2022-01-01", "o": None}


def test_objects_as_written_are_not_parsed_twice(spark, monkeypatch):
    written = spark.createDataFrame([("a\n\"b", 40, "2022-01-01", True), (None, None, None, None)], "t string, a int, d string, b boolean").select(
        "t", F.col("a").cast("decimal(8,2)").alias("a"), F.col("d").cast("date").alias("d"), "b")
    payloads = written.select(rows_to_json(written, out="payload"))
    monkeypatch.setattr(json_functions, "parse_object", lambda payload: F.try_parse_json(F.raise_error(F.concat(F.lit("parsed "), payload)).cast("string")))
    back = json_to_rows(payloads, "payload", written.schema)
    assert back.drop("payload", "__ok").collect() == written.collect() and back.where("__ok").count() == 2


def test_rejects_are_returned_without_a_folder_for_them(spark, tmp_path):
    # Made-up feed rows; the last has a date beyond four-digit years.
    feed = spark.createDataFrame([('{"d":"2022-01-31"}',), ('{"d":"soon"}',), ('{"d":"+12022-01-31"}',)], "payload string")
    schema = spark.createDataFrame([], "d date").schema
    _, rejected = export.append_json_rows(feed, "payload", schema, str(tmp_path / "t"))
    assert sorted(r["payload"] for r in rejected.collect()) == ['{"d":"+12022-01-31"}', '{"d":"soon"}']
    assert [str(r["d"]) for r in spark.read.parquet(str(tmp_path / "t")).collect()] == ["2022-01-31"]


@pytest.mark.parametrize("aside", [False, True])
def test_rows_are_counted_while_they_are_appended(spark, tmp_path, aside):
    # Made-up feed rows.
    feed = spark.createDataFrame([('{"n":1}',), ('{"n":2}',), ('{"n":"two"}',), (None,)], "payload string")
    judged = Observation("judged")
    export.append_json_rows(feed, "payload", spark.createDataFrame([], "n int").schema, str(tmp_path / "t"),
                            rejects=str(tmp_path / "r") if aside else None, judged=judged)
    assert judged.get == {"appended": 2, "rejected": 2} and spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_export_returns_the_number_of_new_rows(spark, odd, tmp_path):
    staged = staging.build_staging(retail_sources(spark, odd), workspace=str(tmp_path / "ids"))
    target, total = str(tmp_path / "t"), staged.count()
    assert export.export_new_rows(staged.where("id <= 3"), target) == 3
    assert export.export_new_rows(staged, target) == total - 3 and export.export_new_rows(staged, target) == 0


def test_feed_rejects_bad_objects(spark, tmp_path):
    good = {c: None for c in STAGING_COLUMNS}
    good.update(company_id=1, transaction_amount="40.00", coupon_valid_start="2022-01-31", payment_method="電子錢包")
    # Made-up feed rows: one valid, then a bad amount, an unknown key, a cut-short object,
    # a day given as text, an impossible date and an amount with three decimals.
    payloads = [json.dumps(good, ensure_ascii=False), json.dumps(dict(good, transaction_amount="zz")),
                json.dumps(dict(good, extra=1)), json.dumps(good)[:40],
                json.dumps(dict(good, transaction_day="thirty")),
                json.dumps(dict(good, coupon_valid_start="2022-02-30")),
                json.dumps(dict(good, transaction_amount=1.005)), json.dumps(good)]
    feed = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "feed_id long, payload string")
    accepted, rejected = export.load_export_feed(feed, str(tmp_path / "t"), str(tmp_path / "r"))
    assert sorted(r["feed_id"] for r in accepted.collect()) == [0, 7]
    assert sorted(r["feed_id"] for r in rejected.collect()) == [1, 2, 3, 4, 5, 6]
    row = accepted.where("feed_id = 0").first()
    assert str(row["transaction_amount"]) == "40.00" and row["payment_method"] == "電子錢包"


def test_decoder_takes_only_one_strict_object(spark):
    schema = "name string, amount decimal(8,2), n int, day date"
    good = '{"name": "a", "amount": "40.00", "n": 1, "day": "2022-01-31"}'
    # Deliberately broken payloads, made up for the test.
    bad = [good + " x", good + good, good.replace('"', "'"), good.replace('"a"', '"a\nb"'), good.replace('"a"', '{"b": 1}'),
           good.replace('"a"', "5"), good.replace('"a"', "true"), good.replace("40.00", "40.00\\n"), good.replace("-31", "-31\\n"),
           good + ', "end of payload"', "", "[]", "null"]
    rows = [(0, good), (1, good.replace('"a"', "null")), (2, '{"n": 3}'), *enumerate(bad, 10), (99, None)]
    feed = spark.createDataFrame(rows, "id int, payload string")
    parsed = spark.createDataFrame([], schema).schema
    out = json_to_rows(feed, "payload", parsed, keep=["id"], ok_col="ok").collect()
    assert sorted(r["id"] for r in out if r["ok"]) == [0, 1, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_load_and_rejects_match_sql(spark, folder):
    path = sf_dir(folder)
    assert_matches_sql(export.export_feed_load_query(spark, path), export.EXPORT_FEED_LOAD_SQL, path)
    assert_matches_sql(export.export_feed_rejects_query(spark, path), export.EXPORT_FEED_REJECTS_SQL, path)
