"""Table maintenance as "current table + change table -> new table".

Single-document writes of the serving side become set operations over a change table
ordered by ``seq``: anti-joins, unions and ordered aggregates. Nothing is updated in
place; callers write the result as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions import epoch_seconds, java_string_hash, ntz_epoch_millis, ntz_epoch_seconds, split_java_list
from cinerank.operators.catalog import resolve_users, users_by_name
from cinerank.operators.stats import tags_per_movie

RATING_MARKER = "MOVIE_RATING_PREFIX:"


def upsert_ratings(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply keyed rating changes ``(uid, mid, score, timestamp, seq)``.

    Pairs without changes are kept as stored, duplicates included. A changed pair
    becomes one row with the score of its last change (highest seq) and the smallest
    stored timestamp, or the first change's timestamp for a new pair.
    """
    touched = changes.groupBy("uid", "mid").agg(
        F.max_by("score", "seq").alias("score"), F.min_by("timestamp", "seq").alias("_first_ts"))
    stored_ts = (ratings.join(touched.select("uid", "mid"), ["uid", "mid"], "left_semi")
                 .groupBy("uid", "mid").agg(F.min("timestamp").alias("_stored_ts")))
    updated = (touched.join(stored_ts, ["uid", "mid"], "left")
               .select("uid", "mid", "score",
                       F.coalesce("_stored_ts", "_first_ts").alias("timestamp")))
    kept = ratings.join(touched.select("uid", "mid"), ["uid", "mid"], "left_anti")
    return kept.select("uid", "mid", "score", "timestamp").unionByName(updated)


def on_scale() -> Column:
    """Whether a rating's score is one of the ten half-star steps."""
    return F.col("score").between(0.5, 5) & (F.col("score") * 2 == F.floor(F.col("score") * 2))


def repair_ratings(ratings: DataFrame, unit: str = "either") -> DataFrame:
    """One row per (uid, mid), as if every rating had been an upsert: the score of the latest row,
    the highest one if several share its second, and the time of the earliest, in seconds.

    Scores off the half-star scale are left out. ``unit`` is that of the stored times.
    """
    seconds = ratings.where(on_scale()).select("uid", "mid", "score", epoch_seconds(F.col("timestamp"), unit).alias("timestamp"))
    return seconds.groupBy("uid", "mid").agg(
        F.max(F.struct("timestamp", "score"))["score"].alias("score"), F.min("timestamp").alias("timestamp"))


def web_rating_changes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Rating-page requests with a known username and a 1..10 star value, as changes:
    score = stars / 2, timestamp = request time in epoch seconds, seq = request_id."""
    resolved = resolve_users(requests, users, "inner")
    valid = resolved.where(F.col("ui_score").between(1, 10))
    return valid.select("uid", "mid", (F.col("ui_score") / 2).alias("score"),
                        ntz_epoch_seconds(F.col("requested_at")).alias("timestamp"),
                        F.col("request_id").alias("seq"))


def rating_actions_to_events(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Rating requests as events and the log lines the streaming side consumes.

    Requests with a known username and a star value are kept; range is not checked.
    score = stars / 2 rounded half up to 2 decimals.
    """
    resolved = resolve_users(requests, users, "inner").where(F.col("ui_score").isNotNull())
    events = resolved.select(
        F.col("request_id").alias("seq"), "uid", "mid",
        F.round(F.col("ui_score") / 2, 2).cast("double").alias("score"),
        ntz_epoch_seconds(F.col("requested_at")).alias("timestamp"))
    line = F.concat(F.lit(RATING_MARKER), F.concat_ws(
        "|", F.col("uid").cast("string"), F.col("mid").cast("string"), F.col("score").cast("string"),
        F.col("timestamp").cast("string")))
    return events.withColumn("line", line)


def append_tags(movies: DataFrame, stored: DataFrame, new_tags: DataFrame, order: list[str]) -> DataFrame:
    """Each catalogue movie's tag text after appending new tags in arrival order.

    The stored text is the distinct stored tags, sorted; every new tag, in ``order``
    and without de-duplication, adds '|' and the tag. NULL when a movie has no tag.
    """
    catalogue = movies.select("mid")
    base = tags_per_movie(stored.join(catalogue, "mid", "left_semi")).withColumnRenamed("tags", "stored")
    entry = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.col("tag").alias("_tag"))
    appended = (new_tags.join(catalogue, "mid", "left_semi").groupBy("mid")
                .agg(F.array_sort(F.collect_list(entry)).alias("_new"))
                .select("mid", F.concat_ws("|", F.transform("_new", lambda e: e["_tag"])).alias("added")))
    joined = catalogue.join(base, "mid", "left").join(appended, "mid", "left")
    return joined.select("mid", F.concat_ws("|", "stored", "added").alias("_t"), "stored", "added").select(
        "mid", F.when(F.col("stored").isNull() & F.col("added").isNull(), F.lit(None).cast("string"))
        .otherwise(F.col("_t")).alias("tags"))


def register_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Accepted sign-ups: the first sign-up (by change_id) of each username that no
    existing user has. uid is the name's Java string hash; ``collides`` flags a uid equal
    to an existing user's or another accepted sign-up's."""
    first = signups.groupBy("username").agg(F.min_by(F.struct("change_id", "changed_at"), "change_id").alias("_s"))
    accepted = (first.join(users.select("username"), "username", "left_anti")
                .select(F.col("_s.change_id").alias("change_id"), "username",
                        F.col("_s.changed_at").alias("changed_at"))
                .withColumn("uid", java_string_hash(F.col("username"))))
    new_counts = accepted.groupBy("uid").agg(F.count(F.lit(1)).alias("_n"))
    existing = users.select("uid").distinct().withColumn("_old", F.lit(True))
    flagged = (accepted.join(new_counts, "uid", "left").join(existing, "uid", "left")
               .withColumn("collides", (F.col("_n") > 1) | F.col("_old").isNotNull()))
    return flagged.select(
        "change_id", "uid", "username", F.lit(True).alias("first"),
        ntz_epoch_millis(F.col("changed_at")).alias("timestamp"),
        F.array().cast("array<string>").alias("prefgenres"), "collides")


def update_preferences(users: DataFrame, edits: DataFrame) -> DataFrame:
    """Users after preference edits ``(username, genres, change_id)``.

    Edits go, in change_id order, to the smallest-uid user with exactly that username.
    Genres split like Java's ``split(",")`` are appended (no trimming, duplicates kept)
    and ``first`` becomes false. Only edited users are returned.
    """
    owners = resolve_users(edits.select("username", "genres", "change_id"), users, "inner")
    items = owners.select("uid", F.struct(
        "change_id", F.coalesce(split_java_list(F.col("genres")), F.array().cast("array<string>")).alias("items")
    ).alias("_e"))
    appended = items.groupBy("uid").agg(F.array_sort(F.collect_list("_e")).alias("_all")).select(
        "uid", F.flatten(F.transform("_all", lambda e: e["items"])).alias("_add"))
    return (users.join(appended, "uid", "inner")
            .select("uid", "username", F.lit(False).alias("first"),
                    F.concat(F.coalesce("prefgenres", F.array().cast("array<string>")), "_add").alias("prefgenres")))


def apply_account_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Users that sign-ups and preference edits touch: uid, username, first, timestamp, prefgenres, added.

    ``changes`` (change_id, username, kind, genres, changed_at) apply in change_id order: 'register'
    as in ``register_users``, 'pref' as in ``update_preferences``. An edit also reaches a user added
    before it, but does nothing without genres or for a name that is not known yet. Users whose
    uids collide are told apart by name.
    """
    added = register_users(users, changes.where(F.col("kind") == "register"))
    owners = users_by_name(users).select("username", "uid", F.lit(None).cast("long").alias("_since")).unionByName(
        added.select("username", "uid", F.col("change_id").alias("_since")))
    edits = changes.where((F.col("kind") == "pref") & F.col("genres").isNotNull()).join(owners, "username").where(
        F.col("_since").isNull() | (F.col("change_id") > F.col("_since")))
    items = F.struct("change_id", split_java_list(F.col("genres")).alias("items"))
    appended = edits.groupBy("uid", "username").agg(F.array_sort(F.collect_list(items)).alias("_all")).select(
        "uid", "username", F.flatten(F.transform("_all", lambda e: e["items"])).alias("_add"))
    columns = ["uid", "username", "first", "timestamp", "prefgenres"]
    known = users.select(*columns, F.lit(False).alias("added")).unionByName(added.select(*columns, F.lit(True).alias("added")))
    none = F.array().cast("array<string>")
    return known.join(appended, ["uid", "username"], "left").where(F.col("added") | F.col("_add").isNotNull()).select(
        "uid", "username", F.when(F.col("_add").isNull(), F.col("first")).otherwise(F.lit(False)).alias("first"), "timestamp",
        F.concat(F.coalesce("prefgenres", none), F.coalesce("_add", none)).alias("prefgenres"), "added")


def delete_by_key(table: DataFrame, keys: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows whose key is not listed; every match goes, nothing cascades."""
    return table.join(keys.select(*key_cols).distinct(), key_cols, "left_anti")
