import pytest

from tidepool.plans import products as P
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (P.products_to_hourly_parquet, P.PRODUCTS_TO_HOURLY_PARQUET_SQL),
    (P.hourly_product_counts, P.HOURLY_PRODUCT_COUNTS_SQL),
    (P.product_decode_quarantine, P.PRODUCT_DECODE_QUARANTINE_SQL),
    (P.product_hour_quality, P.PRODUCT_HOUR_QUALITY_SQL),
    (P.product_name_history, P.PRODUCT_NAME_HISTORY_SQL),
    (P.product_latest_state, P.PRODUCT_LATEST_STATE_SQL),
    (P.product_heavy_hitters_approx, P.PRODUCT_HEAVY_HITTERS_EXACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_distinct_products_within_bounds(spark, sf001):
    got = {(r.dt, r.hour): r.estimate for r in P.distinct_products_hourly_approx(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, P._DUCK_PRODUCTS + 'SELECT dt, "hour", count(DISTINCT id) FROM kept GROUP BY 1, 2')
    exact = {(r[0], r[1]): r[2] for r in rows}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)
