"""The code paths that only large or skewed inputs reach, forced on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from tillstar.operators import ids
from tillstar.operators import staging as purchase_rows
from tillstar.operators.asof import asof_join
from tillstar.operators.joins import hot_key_join, lookup_join
from tillstar.plans import staging
from tillstar.session import materialize, new_workspace, small_reads
from tillstar.sources.tables import retail_sources


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hot_key_join_split_path_equals_plain_join(spark):
    # Made-up purchases: member 1 holds most rows, member 3 has no parent, one NULL member.
    big = spark.createDataFrame([(i, 1 if i % 3 else (i % 7) + 2) for i in range(3000)] + [(9999, None)],
                                "pid long, customer_id long")
    small = spark.createDataFrame([(m, f"p{m}") for m in range(1, 9) if m != 3], "mid long, profile string")
    plain_inner = big.join(small, big.customer_id == small.mid, "inner")
    plain_left = big.join(small, big.customer_id == small.mid, "left")
    split_inner = hot_key_join(big, small, "customer_id", "mid", "inner", limit=-1)
    split_left = hot_key_join(big, small, "customer_id", "mid", "left", limit=-1)
    assert _rows(split_inner) == _rows(plain_inner)
    assert _rows(split_left) == _rows(plain_left)


def test_lookup_join_without_broadcast(spark):
    big = spark.createDataFrame([(i, i % 5) for i in range(100)], "pid long, k long")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(4)], "key long, v string")
    got = lookup_join(big, small, big.k == small.key, "left", limit=-1)
    assert _rows(got) == _rows(big.join(small, big.k == small.key, "left"))


def test_ids_with_many_buckets_are_the_rank(spark):
    keys = [k * 7 + (k % 13) ** 2 for k in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys], "key long").repartition(5)
    out = ids.assign_ids(df, "key", start=101, rows_per_bucket=97).collect()
    got = sorted((r["key"], r["id"]) for r in out)
    assert got == [(k, 101 + i) for i, k in enumerate(sorted(keys))]


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 20000).select((F.col("id") * 3 + 1).alias("key"))
    a = ids.assign_ids(df.repartition(1), "key", rows_per_bucket=1000)
    b = ids.assign_ids(df.repartition(11), "key", rows_per_bucket=1000)
    assert a.exceptAll(b).count() == 0


def test_stored_rows_get_their_rank_without_another_sort(spark, tmp_path):
    keys = [k * 7 + (k % 13) ** 2 for k in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys], "key long").repartition(5)
    out = ids.assign_ids(df, "key", start=101, workspace=str(tmp_path))
    assert "row_number" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["key"], r["id"]) for r in out.collect()) == [(k, 101 + i) for i, k in enumerate(sorted(keys))]


def test_parts_of_stored_rows_are_counted_once(spark, tmp_path):
    out = ids.assign_ids(spark.range(5000).withColumnRenamed("id", "key"), "key", workspace=str(tmp_path))
    assert "Aggregate" not in out._jdf.queryExecution().optimizedPlan().toString()


def _brute_asof(left, right, forward):
    out = []
    for lid, k, t in left:
        cands = [(rt, rid) for rk, rt, rid in right if rk == k and t is not None
                 and ((rt >= t) if forward else (rt <= t))]
        if not cands:
            out.append((lid, None))
            continue
        if forward:
            best = min(cands, key=lambda c: (c[0], c[1]))
        else:
            best = max(cands, key=lambda c: (c[0], c[1]))
        out.append((lid, best[1]))
    return sorted(out, key=lambda x: x[0])


def test_asof_join_matches_brute_force_across_buckets(spark):
    base = dt.datetime(2022, 1, 1)
    # Made-up movements and purchases spread over weeks, with equal times and a hot key.
    left = [(i, i % 4, base + dt.timedelta(hours=7 * i)) for i in range(300)] + [(999, 1, None)]
    right = [(j % 4 if j % 5 else 0, base + dt.timedelta(hours=11 * j - 40), j) for j in range(200)]
    right += [(2, base + dt.timedelta(hours=7 * 10), 5000), (2, base + dt.timedelta(hours=7 * 10), 5001)]
    ldf = spark.createDataFrame(left, "lid long, k long, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k long, rt timestamp_ntz, rid long")
    for forward in (False, True):
        rank = -F.col("rid") if forward else F.col("rid")
        got = asof_join(ldf, rdf, ["k"], "t", "rt", ["rid"], forward=forward, right_rank=rank,
                        bucket_micros=3 * 3_600_000_000)
        want = _brute_asof(left, right, forward)
        assert sorted((r["lid"], r["rid"]) for r in got.collect()) == want


def test_hot_key_join_with_a_key_source(spark):
    big = spark.createDataFrame([(i, 1 if i % 4 else 2) for i in range(400)], "pid long, customer_id long")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "mid long, profile string")
    got = hot_key_join(big, small, "customer_id", "mid", "inner", limit=-1, key_source=big.select("customer_id"))
    assert _rows(got) == _rows(big.join(small, big.customer_id == small.mid))


def test_hot_key_join_works_out_the_large_side_once(spark):
    big = spark.range(400).select(F.col("id").alias("pid"), (F.col("id") % 4).alias("customer_id"))
    # Members of 24 MB: too many to send to every task for each batch.
    members = spark.range(3_000_000).withColumnRenamed("id", "mid")
    joined = hot_key_join(big, members, "customer_id", "mid")
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "__part" in plan
    assert joined.count() == 400


def test_staging_moves_purchases_by_id_once(spark, sf01, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(ids, "materialize", lambda df, path, **options: stored.append(df) or materialize(df, path, **options))
    staging.build_staging(retail_sources(spark, sf01), workspace=str(tmp_path))
    plan = stored[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_members_join_after_rows_are_moved_unless_they_are_many(spark, odd, monkeypatch):
    moved, join = [], purchase_rows.join_customers

    def noted(tx, members, key_source=None):
        moved.append("RepartitionByExpression" in tx._jdf.queryExecution().optimizedPlan().toString())
        return join(tx, members, key_source)

    monkeypatch.setattr(purchase_rows, "join_customers", noted)
    few = staging.build_staging(retail_sources(spark, odd), workspace=new_workspace(spark, "few-members"))
    monkeypatch.setattr(purchase_rows, "GROWING_LIMIT", -1)
    many = staging.build_staging(retail_sources(spark, odd), workspace=new_workspace(spark, "many-members"))
    assert moved == [True, False] and few.count() == many.count() > 0 and few.exceptAll(many).isEmpty()


def test_stored_rows_of_one_part_go_to_several_tasks(spark):
    # Made-up rows of 128 letters, which hardly compress.
    letters = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(2)])
    rows = spark.range(150_000).coalesce(1).select(F.col("id").alias("key"), letters.alias("text"))
    stored = ids.assign_ids(rows, "key", workspace=new_workspace(spark, "parts"), in_ranges=True)
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with small_reads(spark):
        tasks = [r["count"] for r in stored.select("id", F.spark_partition_id().alias("task")).groupBy("task").count().collect()]
    assert sum(tasks) == 150_000 and max(tasks) == 50_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == setting
