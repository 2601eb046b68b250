"""What the site shows: the home page, search results and the page of a movie."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.time import ntz_epoch_millis
from cinerank.operators import catalog, genres, maintenance, search, stats
from cinerank.operators.ranking import best_entries
from cinerank.plans.inputs import Tables
from cinerank.plans.maintenance import USER_REGISTRATION_SQL, run_account_changes, run_web_ratings
from cinerank.plans.search import BUILD_SEARCH_INDEX_SQL, refresh_index, run_search_index, write_index, write_index_by_movie
from cinerank.plans.statistics import STATISTICS_REFRESH_SQL, genre_lists
from cinerank.schemas import POSTINGS, RECS, TAGS
from cinerank.session import materialize, work_folder
from cinerank.sources.tables import Store, read_table, write_table
from cinerank.streaming.buckets import read_buckets

SIMILAR_SHOWN = 6


def similar_shown(movies: DataFrame, movie_recs: DataFrame, n: int = SIMILAR_SHOWN) -> DataFrame:
    """(mid, similar): of each stored list the ``n`` best entries with the names of their movies.

    The list is ranked within its row. A movie entered twice among the ``n`` shows once, with its
    higher score; movies that are no longer in the catalogue leave a gap.
    """
    best = movie_recs.select("mid", best_entries(F.col("recs"), n).alias("_best")).select("mid", F.posexplode(F.expr(
        "filter(_best, (e, i) -> array_position(transform(_best, x -> x.mid), e.mid) = i + 1)")).alias("_pos", "_e"))
    names = movies.select(F.col("mid").alias("_mid"), F.col("name").alias("_name"))
    entry = F.struct("_pos", F.col("_mid").alias("mid"), F.col("_e.score").alias("score"), F.col("_name").alias("name"))
    return best.join(names, F.col("_e.mid") == F.col("_mid")).groupBy("mid").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda x: F.struct(
            x["mid"].alias("mid"), x["score"].alias("score"), x["name"].alias("name"))).alias("similar"))


def movie_page(spark: SparkSession, root: str) -> DataFrame:
    """(mid, name, descri, genres, avg_score, tags, similar) of each movie on a requested page."""
    t = Tables(spark, root)
    asked = t.movies.select("mid", "name", "descri", "genres").join(t.rating_requests.select("mid"), "mid", "left_semi")
    tags = (t.tags.join(asked.select("mid"), "mid", "left_semi").groupBy("mid")
            .agg(F.array_sort(F.collect_list("tag")).alias("tags")))
    similar = similar_shown(t.movies, t.movie_recs.join(asked.select("mid"), "mid", "left_semi"))
    return (catalog.with_average(asked, t.ratings).join(tags, "mid", "left").join(similar, "mid", "left")
            .select("mid", "name", "descri", "genres", "avg_score", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
                    F.coalesce("similar", F.array().cast("array<struct<mid:bigint,score:double,name:string>>")).alias("similar")))


def search_page(spark: SparkSession, root: str, index: dict[str, str] | None = None) -> DataFrame:
    """(query_id, rank, kind, mid, score, name, genres, avg_score): answers to text and genre searches.

    ``index`` names an index that ``run_search_index`` stored; without one it is stored first. All
    requests are answered from what is stored.
    """
    t = Tables(spark, root)
    index = index or run_search_index(spark, root, work_folder(spark, "search"))
    stored = spark.read.parquet(index["postings"]), spark.read.parquet(index["statistics"])
    requests = t.search_requests
    found = [answer(*stored, requests.where(F.col("kind") == kind)).withColumn("kind", F.lit(kind))
             for kind, answer in (("search", search.search), ("genre", search.fuzzy_search))]
    named = found[0].unionByName(found[1]).join(t.movies.select("mid", "name", "genres"), "mid")
    return catalog.with_average(named, t.ratings).select(
        "query_id", "rank", "kind", "mid", "score", "name", "genres", "avg_score")


def first_login_lists(spark: SparkSession, root: str, out: Store | str | None = None) -> DataFrame:
    """(uid, username, first, prefgenres, genre, recs): every user whom a sign-up or a choice of genres
    touches, with the best movies of a preferred genre to start from.

    Writes the updated user table. Without a list for that genre, recs is empty and genre NULL.
    """
    t = Tables(spark, root)
    paths = run_account_changes(t.users, t.account_changes, out or work_folder(spark, "first_login"))
    users = spark.read.parquet(paths["touched"]).withColumn("_genre", genres.preferred_genre())
    # One row per genre of a fixed list.
    lists = F.broadcast(genre_lists(t.movies, t.ratings))
    return users.join(lists, users["_genre"] == lists["genres"], "left").select(
        "uid", "username", "first", "prefgenres", F.col("genres").alias("genre"),
        F.coalesce("recs", F.array().cast(RECS)).alias("recs"))


def home_page_refresh(spark: SparkSession, root: str, out: Store | str | None = None,
                      tallies: str | None = None) -> DataFrame:
    """(section, rank, mid, name, avg_score): all public lists, after the ratings given on the site.

    Writes the updated rating table, its statistics and the lists, replacing the old ones.
    ``tallies`` is the path of the ``rating_tallies`` that an earlier refresh stored for the rating
    table below ``root``; they are then corrected by the changed ratings instead of counted anew.
    """
    t = Tables(spark, root)
    out = out or work_folder(spark, "home_page")
    changes = maintenance.web_rating_changes(t.rating_requests, t.users)
    run_web_ratings(t.ratings, changes, out)
    ratings = read_table(spark, out, "ratings")
    old = t.ratings.join(changes.select("uid", "mid"), ["uid", "mid"], "left_semi")
    known = spark.read.parquet(tallies) if tallies else stats.rating_tallies(t.ratings)
    # Written aside first, as the new tallies may replace the ones they are made from.
    counted = materialize(stats.corrected_tallies(known, old, maintenance.upsert_ratings(old, changes)), "new_tallies")
    for name, table in (("rating_tallies", counted),
                        ("rate_more_movies", stats.counts_of_tallies(counted)),
                        ("rate_more_recently_movies", counted.select("yearmonth", "mid", "count")),
                        ("average_movies", stats.averages_of_tallies(counted)),
                        ("genres_top_movies", genre_lists(t.movies, ratings))):
        write_table(table, out, name)
    best = genres.genre_top_movies(t.movies, ratings).withColumnRenamed("genre", "section")
    sections = [
        catalog.hot_movies(ratings, t.movies).withColumn("section", F.lit("hot")),
        catalog.most_rated(ratings, t.movies).withColumn("section", F.lit("rate")),
        catalog.newest_movies(t.movies, ratings).withColumn("section", F.lit("new")),
        catalog.with_average(best.join(t.movies.select("mid", "name"), "mid"), ratings)]
    shown = [section.select("section", "rank", "mid", "name", "avg_score") for section in sections]
    return spark.read.parquet(write_table(reduce(DataFrame.unionByName, shown), out, "home_page"))


def changed_catalogue(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The movie and tag tables after the deletions and new tags in ``movie_changes``."""
    changes = t.movie_changes
    added = changes.where("kind = 'tag' AND tag IS NOT NULL").select(
        "uid", "mid", "tag", F.floor(ntz_epoch_millis(F.col("changed_at")) / 1000).cast("long").alias("timestamp"))
    return (maintenance.delete_by_key(t.movies, changes.where("kind = 'delete'"), ["mid"]),
            t.tags.select(TAGS.fieldNames()).unionByName(added))


def search_index_upkeep(spark: SparkSession, root: str, out: Store | str | None = None) -> DataFrame:
    """(field, term, mid, tf, dl): the postings of a stored search index that was brought up to date with
    ``movie_changes``, reading only the changed movies anew."""
    t = Tables(spark, root)
    index = write_index_by_movie(catalog.movies_with_tags(t.movies, t.tags), out or work_folder(spark, "search_upkeep"))
    movies, tags = changed_catalogue(t)
    changed = t.movie_changes.where("kind IN ('tag', 'delete')").select("mid").distinct()
    documents = catalog.movies_with_tags(*(table.join(changed, "mid", "left_semi") for table in (movies, tags)))
    refresh_index(index, changed, documents, movies.count())
    return read_buckets(spark, index["postings"], POSTINGS, None)


def tag_search_documents(spark: SparkSession, root: str, out: Store | str | None = None) -> DataFrame:
    """(mid, tags, terms, tokens): each movie's tag text and the size of its part of the search index,
    after the tags and deletions in ``movie_changes``.

    Writes the new tag and movie tables, and the documents and index built from them. Fails if the
    stored index has postings of a movie that is not in the new table.
    """
    t = Tables(spark, root)
    out = out or work_folder(spark, "tag_search")
    for name, table in zip(("movies", "tags"), changed_catalogue(t), strict=True):
        write_table(table, out, name)
    movies = read_table(spark, out, "movies")
    documents = spark.read.parquet(write_table(
        catalog.movies_with_tags(movies, read_table(spark, out, "tags")), out, "search_documents"))
    postings = spark.read.parquet(write_index(documents, out)["postings"])
    if not postings.join(movies, "mid", "left_anti").isEmpty():
        raise ValueError("the search index has postings of movies that are not in the catalogue")
    sizes = postings.groupBy("mid").agg(F.count(F.lit(1)).alias("terms"), F.sum("tf").alias("tokens"))
    return documents.join(sizes, "mid", "left").select(
        "mid", "tags", F.coalesce("terms", F.lit(0)).cast("long").alias("terms"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"))


# Reference SQL (DuckDB dialect) of the pages.

MOVIE_PAGE_SQL = """
WITH e AS (SELECT mid AS src, unnest(recs) AS e FROM movie_recs),
best AS (SELECT src, e.mid AS mid, e.score AS score FROM e WHERE e.mid IS NOT NULL AND e.score IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY src ORDER BY e.score DESC, e.mid) <= 6),
named AS (SELECT b.src, b.mid, max(b.score) AS score, any_value(m.name) AS name FROM best b JOIN movies m USING (mid)
          GROUP BY b.src, b.mid),
s AS (SELECT src AS mid, list({'mid': mid, 'score': score, 'name': name} ORDER BY score DESC, mid) AS similar
      FROM named GROUP BY src),
a AS (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid),
t AS (SELECT mid, list(tag ORDER BY tag) AS tags FROM tags GROUP BY mid)
SELECT m.mid, m.name, m.descri, m.genres, coalesce(a.avg, 0.0) AS avg_score, coalesce(t.tags, []) AS tags,
       coalesce(s.similar, []) AS similar
FROM movies m LEFT JOIN a USING (mid) LEFT JOIN t USING (mid) LEFT JOIN s USING (mid)
WHERE m.mid IN (SELECT mid FROM rating_requests)
"""

SEARCH_INDEX_UPKEEP_SQL = f"""
WITH movies AS (SELECT * FROM main.movies WHERE mid NOT IN (SELECT mid FROM movie_changes WHERE kind = 'delete')),
tags AS (SELECT mid, tag FROM main.tags
         UNION ALL SELECT mid, tag FROM movie_changes WHERE kind = 'tag' AND tag IS NOT NULL)
{BUILD_SEARCH_INDEX_SQL}
"""

TAG_DOCUMENTS_SQL = """
WITH t AS (SELECT mid, tag FROM tags UNION ALL SELECT mid, tag FROM movie_changes WHERE kind = 'tag' AND tag IS NOT NULL)
SELECT m.mid, d.tags FROM movies m LEFT JOIN (
    SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM (SELECT DISTINCT mid, tag FROM t) GROUP BY mid) d USING (mid)
WHERE m.mid NOT IN (SELECT mid FROM movie_changes WHERE kind = 'delete')
"""

FIRST_LOGIN_LISTS_SQL = f"""
WITH n AS ({USER_REGISTRATION_SQL}),
o AS (SELECT uid, username, first, prefgenres, -1 AS since FROM users
      UNION ALL SELECT uid, username, first, prefgenres, change_id FROM n),
p AS (SELECT username, min(uid) AS uid, min(since) AS since FROM o GROUP BY username),
e AS (SELECT p.uid, p.username, c.change_id, CASE WHEN regexp_full_match(c.genres, ',+') THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(c.genres, ',+$', ''), ',') END AS items
      FROM account_changes c JOIN p USING (username) WHERE c.kind = 'pref' AND c.genres IS NOT NULL AND c.change_id > p.since),
a AS (SELECT uid, username, flatten(list(items ORDER BY change_id)) AS added FROM e GROUP BY uid, username),
u AS (SELECT o.uid, o.username, o.first AND a.added IS NULL AS first,
             list_concat(coalesce(o.prefgenres, []::VARCHAR[]), coalesce(a.added, []::VARCHAR[])) AS prefgenres
      FROM o LEFT JOIN a USING (uid, username) WHERE o.since >= 0 OR a.added IS NOT NULL),
g AS (SELECT *, CASE WHEN len(prefgenres) > 0 THEN
             split_part(prefgenres[((uid % len(prefgenres)) + len(prefgenres)) % len(prefgenres) + 1], ' ', 1) END AS key FROM u)
SELECT g.uid, g.username, g.first, g.prefgenres, l.genres AS genre, coalesce(l.recs, []) AS recs
FROM g LEFT JOIN ({STATISTICS_REFRESH_SQL}) l ON l.genres = g.key
"""
