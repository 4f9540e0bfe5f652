"""A hand-worked two-batch load: first rows fix attributes, NULL profiles stay apart."""

import datetime as dt
from decimal import Decimal

from tillstar.plans import warehouse as wh
from tillstar.schemas import STAGING, STAGING_COLUMNS
from tillstar.session import new_workspace

PROFILE = ("female", "30s", "clerk", "mid", "North")
NO_OCCUPATION = ("female", "30s", None, "mid", "North")


def _row(sid, company, industry, shop, location, profile, coupon, expired, day):
    values = dict.fromkeys(STAGING_COLUMNS)
    values.update(
        company_id=7, transaction_year_month=day.strftime("%Y-%m"), transaction_year=day.year,
        transaction_month=day.month, transaction_day=day.day, transaction_amount=Decimal("10.00"),
        payment_method="cash", collect_point_or_not=True, coupon_used_or_not=True, transaction_coupon_id=5,
        transaction_customer_id=8, shop_id=9, company_name=company, industry_category=industry, business_type="t",
        shop_name=shop, shop_location=location, coupon_name=coupon, coupon_description="d", coupon_value=10,
        points_required=100, coupon_valid_start=dt.date(2022, 1, 1), coupon_valid_until=dt.date(2022, 12, 31),
        coupon_is_expired_or_not=expired, coupon_company_id=99, coupon_created_year_month="2021-12",
        coupon_created_year=2021, coupon_created_month=12, coupon_created_day=1)
    values.update(zip(["customer_gender", "customer_age_group", "customer_occupation", "customer_income_level",
                       "customer_living_district"], profile))
    return (sid, *[values[c] for c in STAGING_COLUMNS])


def test_golden_two_batch_load(spark):
    # Made-up staging rows: five purchases of two companies, one shop name, two profiles.
    jan31, feb1 = dt.date(2022, 1, 31), dt.date(2022, 2, 1)
    batch1 = [_row(1, "A", "retail", "S", "North", PROFILE, "Ten", False, jan31),
              _row(2, "A", "catering", "S", "North", PROFILE, "Ten", True, jan31),
              _row(3, "B", "catering", "S", "North", NO_OCCUPATION, "Ten", True, feb1)]
    batch2 = [_row(4, "B", "catering", "S", "South", NO_OCCUPATION, "Ten ", False, feb1),
              _row(5, "A", "catering", "S", "North", PROFILE, "Ten", True, jan31)]
    target = new_workspace(spark, "golden")
    t1, t2 = dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 2)
    wh.load_warehouse(spark.createDataFrame(batch1, STAGING), target, 1, t1)
    wh.load_warehouse(spark.createDataFrame(batch2, STAGING), target, 2, t2)

    fact = {r["id"]: (r["company_id"], r["shop_id"], r["transaction_customer_id"], r["transaction_coupon_id"],
                      r["transaction_datetimes_id"])
            for r in wh.read_table_current(spark, target, wh.FACT_TABLE).collect()}
    assert fact == {1: (1, 1, 1, 1, 1), 2: (1, 1, 1, 1, 1), 3: (3, 1, 3, 1, 3), 4: (3, 4, 4, 4, 3),
                    5: (1, 1, 1, 1, 1)}

    def dim(spec):
        return {r["id"]: r for r in wh.current_dimension(spark, target, spec).collect()}

    companies, shops, customers, coupons, dates = (dim(s) for s in wh.DIMENSIONS)
    assert companies[1]["industry_category"] == "retail"
    assert coupons[1]["coupon_is_expired_or_not"] is False
    assert shops[1]["company_id"] == 1 and coupons[1]["coupon_company_id"] == 1
    assert shops[4]["company_id"] == 3 and coupons[4]["coupon_company_id"] == 3
    every = [(name, i, r) for name, d in [("companies", companies), ("shops", shops), ("customers", customers),
                                          ("coupons", coupons), ("dates", dates)] for i, r in d.items()]
    for name, i, r in every:
        assert r["updated_at"] == (t1 if (name, i) == ("customers", 3) else t2), (name, i)
        assert r["created_at"] == (t2 if i == 4 else t1), (name, i)
