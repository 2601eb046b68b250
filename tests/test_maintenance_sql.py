"""Loaders and table updates agree with their reference SQL on the sf0.01 and odd tables."""

import os

import pytest

from cinerank.plans import lookups
from cinerank.plans import maintenance as m
from tests.oracle import assert_same_rows

CASES = [
    (m.load_movie_file, m.LOAD_MOVIE_FILE_SQL),
    (m.load_rating_file, m.LOAD_RATING_FILE_SQL),
    (m.load_tag_file, m.LOAD_TAG_FILE_SQL),
    (m.file_line_rejects, m.FILE_LINE_REJECTS_SQL),
    (m.catalog_load_and_index, m.CATALOG_LOAD_AND_INDEX_SQL),
    (m.rating_upsert, m.RATING_UPSERT_SQL),
    (m.rating_requests_to_log, m.RATING_REQUESTS_TO_LOG_SQL),
    (m.preference_update, m.PREFERENCE_UPDATE_SQL),
    (m.user_registration, m.USER_REGISTRATION_SQL),
    (m.rating_table_repair, m.RATING_TABLE_REPAIR_SQL),
    (lookups.rating_event_lookup, lookups.RATING_EVENT_LOOKUP_SQL),
    (m.ratings_json_exchange, m.RATINGS_JSON_EXCHANGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, root), sql, root)
