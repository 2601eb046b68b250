"""Statistics and lookup jobs agree with their reference SQL on the sf0.01 tables."""

import pytest

from cinerank.plans import lookups, statistics
from tests.oracle import assert_same_rows

CASES = [
    (statistics.rating_counts, statistics.RATING_COUNTS_SQL),
    (statistics.monthly_rating_counts, statistics.MONTHLY_RATING_COUNTS_SQL),
    (statistics.average_scores, statistics.AVERAGE_SCORES_SQL),
    (statistics.tags_per_movie, statistics.TAGS_PER_MOVIE_SQL),
    (statistics.distinct_raters, statistics.DISTINCT_RATERS_SQL),
    (statistics.rating_histogram, statistics.RATING_HISTOGRAM_SQL),
    (statistics.genre_membership, statistics.GENRE_MEMBERSHIP_SQL),
    (statistics.movies_with_average, statistics.MOVIES_WITH_AVERAGE_SQL),
    (statistics.genre_top_movies, statistics.GENRE_TOP_MOVIES_SQL),
    (statistics.statistics_refresh, statistics.STATISTICS_REFRESH_SQL),
    (statistics.most_rated_movies, statistics.MOST_RATED_MOVIES_SQL),
    (statistics.hot_movies, statistics.HOT_MOVIES_SQL),
    (statistics.newest_movies, statistics.NEWEST_MOVIES_SQL),
    (statistics.cold_start_recs, statistics.COLD_START_RECS_SQL),
    (lookups.movie_details, lookups.MOVIE_DETAILS_SQL),
    (lookups.rating_exists, lookups.RATING_EXISTS_SQL),
    (lookups.movie_tags_lookup, lookups.MOVIE_TAGS_LOOKUP_SQL),
    (lookups.user_movie_tags, lookups.USER_MOVIE_TAGS_SQL),
    (lookups.find_users, lookups.FIND_USERS_SQL),
    (lookups.user_rated_movies, lookups.USER_RATED_MOVIES_SQL),
    (lookups.movie_search_documents, lookups.MOVIE_SEARCH_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), sql, odd)
