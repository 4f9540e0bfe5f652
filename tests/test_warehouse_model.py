"""The set-based load against a row-at-a-time model of get-or-create, on random small batches."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillstar.plans import warehouse as wh
from tillstar.schemas import DIMENSIONS, STAGING, STAGING_COLUMNS
from tillstar.session import new_workspace

TEXT = st.sampled_from(["a", "b", "a ", "B", None])
FACT_KEYS = {"companies": "company_id", "shops": "shop_id", "customers": "transaction_customer_id",
             "coupons": "transaction_coupon_id", "dates": "transaction_datetimes_id"}


def _rows(draw_values):
    rows = []
    for i, (company, shop, loc, gender, coupon, day) in enumerate(draw_values, start=1):
        v = dict.fromkeys(STAGING_COLUMNS)
        d = dt.date(2022, 1, day)
        v.update(company_name=company or "c", industry_category=f"i{i}", business_type="t", shop_name=shop,
                 shop_location=loc, customer_gender=gender, customer_age_group="30s", customer_occupation="x",
                 customer_income_level="m", customer_living_district="d", coupon_name=coupon,
                 coupon_description="d", coupon_value=10, points_required=100,
                 coupon_valid_start=dt.date(2022, 1, 1), coupon_valid_until=dt.date(2022, 2, 1),
                 coupon_is_expired_or_not=bool(i % 2), transaction_year_month=d.strftime("%Y-%m"),
                 transaction_year=d.year, transaction_month=d.month, transaction_day=d.day,
                 transaction_amount=Decimal("1.00"), payment_method="cash")
        rows.append((i, *[v[c] for c in STAGING_COLUMNS]))
    return rows


def _model(rows):
    """Row-at-a-time get-or-create: the first row with a key makes its dimension row."""
    index = {c: i + 1 for i, c in enumerate(STAGING_COLUMNS)}
    seen = {spec.name: {} for spec in DIMENSIONS}
    facts = {}
    for row in rows:
        sid = row[0]
        keys = {}
        for spec in DIMENSIONS:
            key = tuple(row[index[k]] for k in spec.keys)
            if any(k is None for k in key):
                keys[spec.name] = sid
            else:
                keys[spec.name] = seen[spec.name].setdefault(key, sid)
        facts[sid] = keys
    return facts


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT, TEXT, st.integers(1, 3)), min_size=1, max_size=12),
       st.integers(1, 3))
def test_load_matches_row_model_for_any_split(spark, values, parts):
    rows = _rows(values)
    target = new_workspace(spark, "model")
    df = spark.createDataFrame(rows, STAGING)
    for i, part in enumerate(wh.split_staging(df, parts), start=1):
        wh.load_warehouse(part, target, i, dt.datetime(2023, 2, i))
    got = {r["id"]: {name: r[col] for name, col in FACT_KEYS.items()}
           for r in wh.read_table_current(spark, target, wh.FACT_TABLE).collect()}
    assert got == _model(rows)
