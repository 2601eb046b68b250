"""Loading raw files, keyed table updates from the web side, and exchange jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import maintenance, realtime
from cinerank.operators.stats import tags_per_movie
from cinerank.plans.inputs import Tables
from cinerank.schemas import MOVIE_COLUMNS, MOVIES, RATINGS, TAGS, USERS
from cinerank.session import materialize, work_folder
from cinerank.sources import json_exchange, raw_files
from cinerank.sources.tables import Store, write_table


def _store_file(lines: DataFrame, file: str, parsed: DataFrame, name: str) -> DataFrame:
    """Stores the parsed lines of a file, and its bad lines in quarantine; returns the stored rows."""
    materialize(raw_files.reject_lines(lines).where(F.col("file") == file), "quarantine")
    return materialize(parsed, name)


def load_movie_file(spark: SparkSession, root: str) -> DataFrame:
    lines = Tables(spark, root).file_lines
    return _store_file(lines, "movies.csv", raw_files.load_movie_lines(lines), "movies")


def load_rating_file(spark: SparkSession, root: str) -> DataFrame:
    lines = Tables(spark, root).file_lines
    return _store_file(lines, "ratings.csv", raw_files.load_rating_lines(lines), "ratings")


def load_tag_file(spark: SparkSession, root: str) -> DataFrame:
    lines = Tables(spark, root).file_lines
    return _store_file(lines, "tags.csv", raw_files.load_tag_lines(lines), "tags")


def file_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return materialize(raw_files.reject_lines(Tables(spark, root).file_lines), "quarantine")


def loaded_documents(movie_rows: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """One search document per loaded movie line, with the distinct tags of its mid."""
    return movie_rows.join(tags_per_movie(tag_rows), "mid", "left").select("line_id", *MOVIE_COLUMNS, "tags")


def catalog_load_and_index(spark: SparkSession, root: str) -> DataFrame:
    """Loads all raw files into stored tables, and returns the stored search documents."""
    out = run_load(spark, Tables(spark, root).file_lines, work_folder(spark, "load"))
    return spark.read.parquet(out["documents"])


def run_load(spark: SparkSession, lines: DataFrame, out: Store | str, on_error: str = "skip",
             unit: str = "seconds") -> dict[str, str]:
    """The loader job: typed movie, rating and tag tables, the quarantine of bad lines and
    the search documents, each replacing its table. Options as in ``sources.raw_files``."""
    movies = raw_files.load_movie_lines(lines, on_error)
    tags = raw_files.load_tag_lines(lines, on_error, unit)
    return {
        "movies": write_table(movies.drop("line_id"), out, "movies"),
        "ratings": write_table(raw_files.load_rating_lines(lines, on_error, unit).drop("line_id"), out, "ratings"),
        "tags": write_table(tags.drop("line_id"), out, "tags"),
        "rejects": write_table(raw_files.reject_lines(lines), out, "file_line_rejects"),
        "documents": write_table(loaded_documents(movies, tags), out, "search_documents"),
    }


def load_files(spark: SparkSession, movies: str, ratings: str, tags: str, out: Store | str, on_error: str = "skip",
               unit: str = "seconds") -> dict[str, str]:
    """The loader job over the raw files themselves; returns the paths of the stored tables."""
    return run_load(spark, raw_files.read_lines(spark, movies, ratings, tags), out, on_error, unit)


def import_whole_files(lines: DataFrame, out: Store | str, parts: tuple[str, ...] = (), unit: str = "either") -> DataFrame:
    """Loads files of which every line is good, and refuses the others as a whole.

    Lines with equal values of the columns ``parts`` belong to one delivered file of their kind.
    Writes the tables and a report with one row per delivered file: file, ``parts``, lines, loaded
    (rows it brought), first_bad (its first bad line), newest (its latest time). Returns the report.
    """
    spark, reports = lines.sparkSession, []
    for file, name, schema in ((raw_files.MOVIE_FILE, "movies", MOVIES), (raw_files.RATING_FILE, "ratings", RATINGS),
                               (raw_files.TAG_FILE, "tags", TAGS)):
        judged = raw_files.judge_lines(lines, file, parts, unit)
        time = F.col("timestamp") if "timestamp" in judged.columns else F.lit(None).cast("long")
        report = judged.groupBy("file", *parts).agg(
            F.count(F.lit(1)).alias("lines"), F.min(F.when(F.col("reason").isNotNull(), F.col("line_id"))).alias("first_bad"),
            F.max(time).alias("newest"))
        good = F.col("first_bad").isNull()
        report = materialize(report.select("file", *parts, "lines", F.when(good, F.col("lines")).otherwise(0).alias("loaded"),
                                           "first_bad", F.when(good, F.col("newest")).alias("newest")), "delivered_files")
        refused = report.where(~good).select("file", *(F.col(part).alias(f"_{part}") for part in parts))
        same = [judged["file"] == refused["file"], *(judged[part].eqNullSafe(refused[f"_{part}"]) for part in parts)]
        write_table(judged.join(refused, same, "left_anti").select(schema.fieldNames()), out, name)
        reports.append(report)
    return spark.read.parquet(write_table(reduce(DataFrame.unionByName, reports), out, "delivered_files"))


def import_files(spark: SparkSession, movies: str, ratings: str, tags: str, out: Store | str) -> DataFrame:
    """Loads three raw files by path and returns, for each good movie line, (mid, name, ratings,
    avg_score, tags) from the stored tables."""
    paths = load_files(spark, movies, ratings, tags, out)
    scores = spark.read.parquet(paths["ratings"]).groupBy("mid").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("avg_score"))
    return spark.read.parquet(paths["documents"]).join(scores, "mid", "left").select(
        "mid", "name", F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
        F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"), "tags")


def run_web_ratings(ratings: DataFrame, changes: DataFrame, out: Store | str,
                    history: DataFrame | None = None) -> dict[str, str]:
    """Applies ratings from the web page: writes the new rating table, and each user's
    recent ratings with these added to the ``history`` kept so far."""
    recent = changes.select("uid", "mid", "score", "seq")
    if history is not None:
        recent = history.select("uid", "mid", "score", "seq").unionByName(recent)
    return {"ratings": write_table(maintenance.upsert_ratings(ratings, changes), out, "ratings"),
            "history": write_table(realtime.recent_history(recent), out, "recent_ratings")}


def rating_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored rating table after all valid ratings from the web page."""
    t = Tables(spark, root)
    changes = maintenance.web_rating_changes(t.rating_requests, t.users)
    return spark.read.parquet(run_web_ratings(t.ratings, changes, work_folder(spark, "web_ratings"))["ratings"])


def run_rating_repair(ratings: DataFrame, out: Store | str, unit: str = "either") -> dict[str, str]:
    """Writes the repaired rating table, and the rows with a score off the scale as they were."""
    return {"off_scale": write_table(ratings.where(~maintenance.on_scale()), out, "ratings_off_scale"),
            "ratings": write_table(maintenance.repair_ratings(ratings, unit), out, "ratings")}


def rating_table_repair(spark: SparkSession, root: str, out: Store | str | None = None) -> DataFrame:
    """The rating table with each user's opinion of a movie once and all times in seconds."""
    return spark.read.parquet(run_rating_repair(Tables(spark, root).ratings, out or work_folder(spark, "rating_repair"))["ratings"])


def rating_requests_to_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return maintenance.rating_actions_to_events(t.rating_requests, t.users)


def run_registration(users: DataFrame, signups: DataFrame, out: Store | str) -> dict[str, str]:
    """Writes the accepted sign-ups, and the user table with them added."""
    spark = users.sparkSession
    accepted = write_table(maintenance.register_users(users, signups), out, "accepted_signups")
    added = spark.read.parquet(accepted).select(USERS.fieldNames())
    return {"accepted": accepted, "users": write_table(users.select(USERS.fieldNames()).unionByName(added), out, "users")}


def user_registration(spark: SparkSession, root: str, out: Store | str | None = None) -> DataFrame:
    """The accepted sign-ups, which the stored user table now has too."""
    t = Tables(spark, root)
    signups = t.account_changes.where(F.col("kind") == "register")
    return spark.read.parquet(run_registration(t.users, signups, out or work_folder(spark, "registration"))["accepted"])


def run_preferences(users: DataFrame, edits: DataFrame, out: Store | str) -> dict[str, str]:
    """Writes the users with an edit, and the whole user table with their new preferences."""
    spark = users.sparkSession
    edited = write_table(maintenance.update_preferences(users, edits), out, "edited_users")
    new = spark.read.parquet(edited).select("uid", "username", F.col("first").alias("_first"), F.col("prefgenres").alias("_new"))
    # The owner of an edit may share the uid with another name, and the name with another uid.
    updated = users.join(new, ["uid", "username"], "left").select(
        "uid", "username", F.coalesce("_first", "first").alias("first"), "timestamp",
        F.when(F.col("_first").isNull(), F.col("prefgenres")).otherwise(F.col("_new")).alias("prefgenres"))
    return {"edited": edited, "users": write_table(updated, out, "users")}


def preference_update(spark: SparkSession, root: str, out: Store | str | None = None) -> DataFrame:
    """The users with an edit, as the stored user table now has them."""
    t = Tables(spark, root)
    edits = t.account_changes.where(F.col("kind") == "pref")
    return spark.read.parquet(run_preferences(t.users, edits, out or work_folder(spark, "preferences"))["edited"])


def run_account_changes(users: DataFrame, changes: DataFrame, out: Store | str) -> dict[str, str]:
    """Takes in sign-ups and preference edits in their order: writes the users they touch, and the
    whole user table with these as they now stand."""
    touched = write_table(maintenance.apply_account_changes(users, changes), out, "touched_users")
    now = users.sparkSession.read.parquet(touched)
    others = users.join(now, ["uid", "username"], "left_anti")
    table = others.select(USERS.fieldNames()).unionByName(now.select(USERS.fieldNames()))
    return {"touched": touched, "users": write_table(table, out, "users")}


def run_tag_append(movies: DataFrame, stored: DataFrame, new_tags: DataFrame, order: list[str],
                   out: Store | str) -> dict[str, str]:
    """Writes the tag table with the new rows added, and the search documents with the tag text that
    they extend."""
    texts = maintenance.append_tags(movies, stored, new_tags, order)
    return {"tags": write_table(stored.select(TAGS.fieldNames()).unionByName(new_tags.select(TAGS.fieldNames())), out, "tags"),
            "documents": write_table(movies.join(texts, "mid", "left"), out, "search_documents")}


def ratings_json_exchange(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export the rating table as JSON Lines below the work folder and read it back."""
    folder = folder or work_folder(spark, "ratings_json")
    json_exchange.export_json(Tables(spark, root).ratings, folder)
    return json_exchange.read_json(spark, folder, RATINGS)


# Reference SQL (DuckDB dialect) of the loaders and table updates.

_TRIM = r"lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_WHOLE = r"'[+-]?[0-9]+'"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _whole(f: str) -> str:
    return f"(CASE WHEN regexp_full_match({f}, {_WHOLE}) THEN try_cast({f} AS BIGINT) END)"


def _decimal(f: str) -> str:
    value = f"(CASE WHEN regexp_full_match({f}, {_DECIMAL}) THEN try_cast({f} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def _split(file: str, delimiter: str) -> str:
    return (f"SELECT line_id, file, line, list_transform(string_split(line, '{delimiter}'), {_TRIM}) AS f "
            f"FROM file_lines WHERE file = '{file}'")


_MOVIE_FIELDS = ", ".join(f"f[{i + 2}] AS {c}" for i, c in enumerate(
    ["name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors"]))

_MOVIES_JUDGED = f"""
SELECT line_id, file, line, {_whole('f[1]')} AS mid, {_MOVIE_FIELDS},
       CASE WHEN len(f) < 10 THEN 'fewer than 10 fields'
            WHEN {_whole('f[1]')} IS NULL THEN 'movie id is not a whole number' END AS reason
FROM ({_split('movies.csv', '^')})
"""

_RATINGS_JUDGED = f"""
SELECT line_id, file, line, {_whole('f[1]')} AS uid, {_whole('f[2]')} AS mid, {_decimal('f[3]')} AS score,
       {_whole('f[4]')} AS timestamp,
       CASE WHEN len(f) < 4 THEN 'fewer than 4 fields'
            WHEN {_whole('f[1]')} IS NULL THEN 'user id is not a whole number'
            WHEN {_whole('f[2]')} IS NULL THEN 'movie id is not a whole number'
            WHEN {_decimal('f[3]')} IS NULL THEN 'score is not a finite number'
            WHEN {_whole('f[4]')} IS NULL THEN 'timestamp is not a whole number' END AS reason
FROM ({_split('ratings.csv', ',')})
"""

_TAGS_JUDGED = f"""
SELECT line_id, file, line, {_whole('f[1]')} AS uid, {_whole('f[2]')} AS mid, f[3] AS tag, {_whole('f[4]')} AS timestamp,
       CASE WHEN len(f) < 4 THEN 'fewer than 4 fields'
            WHEN {_whole('f[1]')} IS NULL THEN 'user id is not a whole number'
            WHEN {_whole('f[2]')} IS NULL THEN 'movie id is not a whole number'
            WHEN {_whole('f[4]')} IS NULL THEN 'timestamp is not a whole number' END AS reason
FROM ({_split('tags.csv', ',')})
"""

LOAD_MOVIE_FILE_SQL = f"""
SELECT line_id, mid, name, descri, timelong, issue, shoot, language, genres, actors, directors
FROM ({_MOVIES_JUDGED}) WHERE reason IS NULL
"""

LOAD_RATING_FILE_SQL = f"SELECT line_id, uid, mid, score, timestamp FROM ({_RATINGS_JUDGED}) WHERE reason IS NULL"

LOAD_TAG_FILE_SQL = f"SELECT line_id, uid, mid, tag, timestamp FROM ({_TAGS_JUDGED}) WHERE reason IS NULL"

FILE_LINE_REJECTS_SQL = f"""
SELECT line_id, file, line, reason FROM ({_MOVIES_JUDGED}) WHERE reason IS NOT NULL
UNION ALL SELECT line_id, file, line, reason FROM ({_RATINGS_JUDGED}) WHERE reason IS NOT NULL
UNION ALL SELECT line_id, file, line, reason FROM ({_TAGS_JUDGED}) WHERE reason IS NOT NULL
UNION ALL SELECT line_id, file, line, 'unknown file' FROM file_lines
          WHERE file IS NULL OR file NOT IN ('movies.csv', 'ratings.csv', 'tags.csv')
"""

CATALOG_LOAD_AND_INDEX_SQL = f"""
WITH m AS ({LOAD_MOVIE_FILE_SQL}),
t AS (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags
      FROM (SELECT DISTINCT mid, tag FROM ({LOAD_TAG_FILE_SQL})) GROUP BY mid)
SELECT m.*, t.tags FROM m LEFT JOIN t USING (mid)
"""

_BY_NAME = "(SELECT username, min(uid) AS uid FROM users GROUP BY username)"

RATING_UPSERT_SQL = f"""
WITH c AS (SELECT u.uid, r.mid, CAST(r.ui_score AS DOUBLE) / 2 AS score,
                  CAST(floor(epoch(r.requested_at)) AS BIGINT) AS ts, r.request_id AS seq
           FROM rating_requests r JOIN {_BY_NAME} u USING (username) WHERE r.ui_score BETWEEN 1 AND 10),
t AS (SELECT uid, mid, arg_max(score, seq) AS score, arg_min(ts, seq) AS first_ts FROM c GROUP BY uid, mid),
s AS (SELECT uid, mid, min(timestamp) AS st FROM ratings GROUP BY uid, mid)
SELECT r.uid, r.mid, r.score, r.timestamp FROM ratings r ANTI JOIN t USING (uid, mid)
UNION ALL
SELECT t.uid, t.mid, t.score, coalesce(s.st, t.first_ts) AS timestamp FROM t LEFT JOIN s USING (uid, mid)
"""

RATING_TABLE_REPAIR_SQL = """
WITH s AS (SELECT uid, mid, score, CASE WHEN timestamp >= 100000000000 THEN timestamp // 1000 ELSE timestamp END AS ts
           FROM ratings WHERE score IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5))
SELECT uid, mid, first(score ORDER BY ts DESC, score DESC) AS score, min(ts) AS timestamp FROM s GROUP BY uid, mid
"""

RATING_REQUESTS_TO_LOG_SQL = f"""
WITH e AS (SELECT r.request_id AS seq, u.uid, r.mid, round(CAST(r.ui_score AS DOUBLE) / 2, 2) AS score,
                  CAST(floor(epoch(r.requested_at)) AS BIGINT) AS timestamp
           FROM rating_requests r JOIN {_BY_NAME} u USING (username) WHERE r.ui_score IS NOT NULL)
SELECT seq, uid, mid, score, timestamp,
       'MOVIE_RATING_PREFIX:' || CAST(uid AS VARCHAR) || '|' || CAST(mid AS VARCHAR) || '|' || CAST(score AS VARCHAR)
       || '|' || CAST(timestamp AS VARCHAR) AS line
FROM e
"""

PREFERENCE_UPDATE_SQL = f"""
WITH e AS (SELECT u.uid, c.change_id,
                  CASE WHEN c.genres IS NULL OR regexp_full_match(c.genres, ',+') THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(c.genres, ',+$', ''), ',') END AS items
           FROM account_changes c JOIN {_BY_NAME} u USING (username) WHERE c.kind = 'pref'),
a AS (SELECT uid, flatten(list(items ORDER BY change_id)) AS added FROM e GROUP BY uid)
SELECT x.uid, x.username, false AS first, list_concat(coalesce(x.prefgenres, []::VARCHAR[]), a.added) AS prefgenres
FROM users x JOIN a USING (uid)
"""

_JAVA_HASH = """(SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (SELECT
  list_reduce(list_prepend(0::BIGINT, flatten(list_transform(string_split(NAME, ''), lambda c:
      CASE WHEN unicode(c) > 65535 THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
           ELSE [unicode(c)] END))), lambda h, u: (h * 31 + u) % 4294967296) AS h))"""

USER_REGISTRATION_SQL = f"""
WITH s AS (SELECT * FROM account_changes WHERE kind = 'register' AND username NOT IN (SELECT username FROM users)
           QUALIFY row_number() OVER (PARTITION BY username ORDER BY change_id) = 1),
h AS (SELECT change_id, username, changed_at, {_JAVA_HASH.replace('NAME', 'username')} AS uid FROM s)
SELECT change_id, uid, username, true AS first, epoch_ms(changed_at) AS timestamp, []::VARCHAR[] AS prefgenres,
       (count(*) OVER (PARTITION BY uid) > 1 OR uid IN (SELECT uid FROM users)) AS collides
FROM h
"""

RATINGS_JSON_EXCHANGE_SQL = "SELECT uid, mid, score, timestamp FROM ratings"
