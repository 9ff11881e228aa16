import pytest

from tidepool.plans import sensors as S
from tests.compare import assert_same_rows

CASES = [
    (S.sensor_id_hashes, S.SENSOR_ID_HASHES_SQL),
    (S.sensor_hash_factors, S.SENSOR_HASH_FACTORS_SQL),
    (S.sensor_id_tokens, S.SENSOR_ID_TOKENS_SQL),
    (S.sensor_token_counts, S.SENSOR_TOKEN_COUNTS_SQL),
    (S.sensor_line_rejects, S.SENSOR_LINE_REJECTS_SQL),
    (S.sensor_mean_final, S.SENSOR_MEAN_FINAL_SQL),
    (S.sensor_top2_final, S.SENSOR_TOP2_FINAL_SQL),
    (S.sensor_top_k, S.SENSOR_TOP_K_SQL),
    (S.sensor_unique_readings, S.SENSOR_UNIQUE_READINGS_SQL),
    (S.sensor_mean_changelog, S.SENSOR_MEAN_CHANGELOG_SQL),
    (S.sensor_top2_changelog, S.SENSOR_TOP2_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)
