import pytest

from tillstar.plans import reports as r
from tests.conftest import assert_matches_sql, duck_views

CASES = [
    (r.monthly_revenue_by_company_query, r.MONTHLY_REVENUE_BY_COMPANY_SQL),
    (r.coupon_redemption_by_offer_query, r.COUPON_REDEMPTION_BY_OFFER_SQL),
    (r.revenue_by_member_profile_query, r.REVENUE_BY_MEMBER_PROFILE_SQL),
    (r.payment_method_mix_query, r.PAYMENT_METHOD_MIX_SQL),
    (r.out_of_window_coupon_use_query, r.OUT_OF_WINDOW_COUPON_USE_SQL),
    (r.cross_company_coupon_use_query, r.CROSS_COMPANY_COUPON_USE_SQL),
    (r.coupon_cost_by_company_query, r.COUPON_COST_BY_COMPANY_SQL),
    (r.outlet_daily_revenue_query, r.OUTLET_DAILY_REVENUE_SQL),
    (r.top_members_by_spend_query, r.TOP_MEMBERS_BY_SPEND_SQL),
    (r.rolling_revenue_by_company_query, r.ROLLING_REVENUE_BY_COMPANY_SQL),
    (r.late_purchases_query, r.LATE_PURCHASES_SQL),
    (r.member_points_balance_query, r.MEMBER_POINTS_BALANCE_SQL),
    (r.coupon_grant_usage_query, r.COUPON_GRANT_USAGE_SQL),
    (r.new_members_by_month_query, r.NEW_MEMBERS_BY_MONTH_SQL),
    (r.member_duplicate_signups_query, r.MEMBER_DUPLICATE_SIGNUPS_SQL),
    (r.member_activity_summary_query, r.MEMBER_ACTIVITY_SUMMARY_SQL),
    (r.grant_redemption_match_query, r.GRANT_REDEMPTION_MATCH_SQL),
    (r.points_to_purchase_asof_query, r.POINTS_TO_PURCHASE_ASOF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, query, sql, folder):
    from tests.conftest import sf_dir
    path = sf_dir(folder)
    assert_matches_sql(query(spark, path), sql, path)


def test_approx_distinct_members_within_five_percent(spark, sf01):
    got = {row["month"]: row["members_estimate"] for row in r.approx_distinct_members_by_month_query(spark, sf01).collect()}
    exact = dict(duck_views(sf01).execute(
        "SELECT strftime(transaction_date, '%Y-%m'), count(DISTINCT customer_id) FROM purchases "
        "WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf01):
    rows = r.approx_amount_quantiles_query(spark, sf01).collect()
    con = duck_views(sf01)
    for row in rows:
        amounts = sorted(float(a) for (a,) in con.execute(
            "SELECT transaction_amount FROM (SELECT DISTINCT * FROM purchases) WHERE company_id = ?",
            [row["company_id"]]).fetchall())
        n = len(amounts)
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            positions = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert positions, (q, value)
            assert min(abs(p / n - q) for p in positions) <= 0.01


def test_staging_reports_accept_a_stored_staging_table(spark, sf01):
    from tillstar.plans.staging import staging_rows_query
    staged = staging_rows_query(spark, sf01).drop("id")
    for report, sql in [(r.coupon_redemption_by_offer, r.COUPON_REDEMPTION_BY_OFFER_SQL),
                        (r.payment_method_mix, r.PAYMENT_METHOD_MIX_SQL),
                        (r.coupon_cost_by_company, r.COUPON_COST_BY_COMPANY_SQL)]:
        assert_matches_sql(report(staged), sql, sf01)
