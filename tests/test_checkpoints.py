import pytest

from tidepool.plans import checkpoints as C
from tests.compare import assert_same_rows

CASES = [
    (C.checkpoint_offsets, C.CHECKPOINT_OFFSETS_SQL),
    (C.checkpoint_summary, C.CHECKPOINT_SUMMARY_SQL),
    (C.consumer_lag, C.CONSUMER_LAG_SQL),
    (C.checkpoint_batch_throughput, C.CHECKPOINT_BATCH_THROUGHPUT_SQL),
    (C.topic_partition_stats, C.TOPIC_PARTITION_STATS_SQL),
    (C.topic_key_skew, C.TOPIC_KEY_SKEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)
