import pytest

from tillstar.plans import quality, reports
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (quality.outlet_merchant_mismatch_query, quality.OUTLET_MERCHANT_MISMATCH_SQL),
    (quality.text_variants_query, quality.TEXT_VARIANTS_SQL),
    (reports.coupon_grant_funnel_query, reports.COUPON_GRANT_FUNNEL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_report_matches_sql(spark, query, sql, folder):
    path = sf_dir(folder)
    assert_matches_sql(query(spark, path), sql, path)


def test_text_variants_finds_case_and_space_spellings(spark, sf01):
    rows = quality.text_variants_query(spark, sf01).collect()
    assert rows and all(r["normalised"] == r["value"].strip().lower() for r in rows)
