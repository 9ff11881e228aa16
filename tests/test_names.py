import pytest

from tidepool.plans import names as N
from tests.compare import assert_same_rows, duckdb_rows

STRICT = {N.name_latest_upsert, N.name_upsert_changelog}


def _strict_topic_has_rejects(folder):
    _, rows = duckdb_rows(folder, N._DUCK_NAMES + "SELECT count(*) FROM classified "
                                                  "WHERE topic = 'id_names' AND reason IS NOT NULL")
    return rows[0][0] > 0

CASES = [
    (N.name_decode_quarantine, N.NAME_DECODE_QUARANTINE_SQL),
    (N.name_table_duplicates, N.NAME_TABLE_DUPLICATES_SQL),
    (N.name_latest_upsert, N.NAME_LATEST_UPSERT_SQL),
    (N.name_upsert_changelog, N.NAME_UPSERT_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_brute_force(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    if job in STRICT and _strict_topic_has_rejects(path):
        with pytest.raises(Exception, match="undecodable"):
            job(spark, path).collect()
        return
    assert_same_rows(job(spark, path), path, sql)


def test_legacy_topic_fails_strict_decoding(spark, sf001):
    with pytest.raises(Exception, match="undecodable"):
        N.messages(spark, sf001, N.LEGACY_TOPIC).count()


@pytest.mark.parametrize("job,sql", [(N.names_to_jdbc, N.NAMES_TO_JDBC_SQL),
                                     (N.names_to_olap_bulk, N.NAMES_TO_OLAP_BULK_SQL)],
                         ids=["names_to_jdbc", "names_to_olap_bulk"])
def test_streamed_sinks_hold_every_record_once(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job", [N.names_to_jdbc, N.names_to_olap_bulk])
def test_streamed_sinks_fail_on_legacy_topic(spark, sf001, job):
    with pytest.raises(Exception, match="undecodable"):
        job(spark, sf001, N.LEGACY_TOPIC).collect()
