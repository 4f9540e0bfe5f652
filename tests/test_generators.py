import datetime as dt

from pyspark.sql import functions as F

from tillstar.operators.generate import generate_table, uniform
from tillstar.plans import generators as g


def _shares(df, col):
    n = df.count()
    return {r[col]: r["count"] / n for r in df.groupBy(col).count().collect()}


def test_members_follow_the_weights(spark):
    m = g.generate_members(spark, 200_000, seed=7).cache()
    for col, (values, weights) in [("gender", g.GENDERS), ("age_group", g.AGE_GROUPS),
                                   ("occupation", g.OCCUPATIONS), ("income_level", g.INCOME_LEVELS)]:
        shares = _shares(m, col)
        assert set(shares) == set(values)
        for v, w in zip(values, weights):
            assert abs(shares[v] - w / sum(weights)) <= 0.005, (col, v)
    districts = _shares(m, "living_district")
    assert len(districts) == 17 and all(abs(s - 1 / 17) <= 0.005 for s in districts.values())
    row = m.where("id = 1").first()
    assert row["phone"] == 98765432 and row["email"] == row["email"].lower() and row["email"].endswith("@example.com")
    assert m.where(F.greatest(*[F.col(c).isNull() for c in m.columns])).count() == 0


def test_output_does_not_depend_on_partitioning(spark):
    cols = {"u": uniform(3, "x")}
    a = generate_table(spark, 10_000, cols, partitions=1)
    b = generate_table(spark, 10_000, cols, partitions=13)
    assert a.exceptAll(b).count() == 0
    p1 = g.generate_purchases(spark, 5_000, seed=1)
    p2 = g.generate_purchases(spark, 5_000, seed=1).repartition(7)
    assert p1.exceptAll(p2).count() == 0 and p1.count() == 10_000


def test_purchases_stay_in_range(spark):
    p = g.generate_purchases(spark, 100_000, seed=11).cache()
    c1 = p.where("company_id = 1")
    assert c1.agg(F.min("id"), F.max("id")).first() == (1, 100_000)
    stats = p.groupBy("company_id").agg(F.min("coupon_id"), F.max("coupon_id"), F.min("shop_id"), F.max("shop_id"),
                                        F.min("customer_id"), F.max("customer_id"), F.min("transaction_amount"),
                                        F.max("transaction_amount"), F.min("transaction_date"),
                                        F.max("transaction_date")).orderBy("company_id").collect()
    assert tuple(stats[0])[1:7] == (1, 8, 1, 8, 1, 1102) and tuple(stats[1])[1:7] == (9, 17, 9, 16, 1, 1102)
    assert float(stats[0][7]) == 40 and float(stats[0][8]) == 1399
    assert stats[0][9] >= dt.datetime(2022, 1, 1, 9) and stats[0][10] <= dt.datetime(2023, 1, 31, 22)
    used = p.agg(F.avg(F.col("coupon_used").cast("double"))).first()[0]
    assert abs(used - 0.8) <= 0.005
    methods = _shares(p, "payment_method")
    assert set(methods) == set(g.PAYMENT_METHODS) and all(abs(s - 0.25) <= 0.005 for s in methods.values())
