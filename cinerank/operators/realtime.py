"""Real-time recommendation logic as plain DataFrame functions, so that it runs over a
whole table in batch and over each micro-batch inside ``foreachBatch`` alike.

* ``log_payloads`` picks rating payloads out of application-log lines;
* ``judge_events`` parses them into typed events or rejects them with a reason;
* ``recent_history`` keeps each user's newest events;
* ``stream_candidates`` takes the unrated neighbours of each user's latest movie;
* ``stream_scores`` scores them against the user's recent ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions import java_trim, parse_decimal, parse_whole, split_keep_empty
from cinerank.operators.joins import split_join
from cinerank.operators.maintenance import RATING_MARKER
from cinerank.operators.movie_vectors import MovieVectors
from cinerank.operators.ranking import SCORE_DECIMALS, pack_recs, top_k_per_group, top_scored
from cinerank.schemas import RECS

# History kept per user, history read when scoring, candidates per trigger, cut-off.
HISTORY_KEPT, HISTORY_USED, CANDIDATES, MIN_SIM = 40, 20, 20, 0.6
# Users (and neighbours) per sub-block of one trigger movie in the candidate join.
NEIGHBOUR_BLOCK = 1024


def log_payloads(log: DataFrame) -> DataFrame:
    """(log_offset, payload) for every line containing the marker: the text after the
    first marker up to the next one or the end, trimmed of code points <= U+0020."""
    marked = log.where(F.col("value").contains(RATING_MARKER))
    part = F.split_part(F.col("value"), F.lit(RATING_MARKER), F.lit(2))
    return marked.select("log_offset", java_trim(part).alias("payload"))


def judge_events(payloads: DataFrame) -> DataFrame:
    """(log_offset, payload, seq, uid, mid, score, timestamp, reason); ``reason`` is NULL
    for a good payload. Fields are split on '|', kept when empty and trimmed; the
    fourth is cut at its first '#'."""
    fields = F.transform(split_keep_empty(F.col("payload"), "|"), java_trim)
    # Exploding a single value works it out once; a plain column is worked out again at each use.
    cut = payloads.select("log_offset", "payload", F.explode(F.array(fields)).alias("_f"))
    values = F.struct(
        parse_whole(F.get("_f", 0)).alias("uid"),
        parse_whole(F.get("_f", 1)).alias("mid"),
        parse_decimal(F.get("_f", 2)).alias("score"),
        parse_whole(F.substring_index(F.get("_f", 3), "#", 1)).alias("timestamp"))
    parsed = cut.select("log_offset", "payload", F.size("_f").alias("_n"), F.explode(F.array(values)).alias("_v")).select(
        "log_offset", "payload", "_n", "_v.*")
    reason = (F.when(F.col("payload") == "", F.lit("empty payload"))
              .when(F.col("_n") < 4, F.lit("fewer than 4 fields"))
              .when(F.col("uid").isNull(), F.lit("user id is not a whole number"))
              .when(F.col("mid").isNull(), F.lit("movie id is not a whole number"))
              .when(F.col("score").isNull(), F.lit("score is not a finite number"))
              .when(F.col("timestamp").isNull(), F.lit("time is not a whole number")))
    return parsed.select("log_offset", "payload", F.col("log_offset").alias("seq"), "uid", "mid", "score",
                         "timestamp", reason.alias("reason"))


def good_events(judged: DataFrame) -> DataFrame:
    """(seq, uid, mid, score, timestamp) of the good payloads."""
    return judged.where(F.col("reason").isNull()).select("seq", "uid", "mid", "score", "timestamp")


def monthly_events(log: DataFrame) -> DataFrame:
    """(seq, uid, mid, score, timestamp, month): good events with the UTC month (yyyyMM) they were logged in."""
    months = log.select(F.col("log_offset").alias("seq"), F.date_format("logged_at", "yyyyMM").cast("int").alias("month"))
    return good_events(judge_events(log_payloads(log))).join(months, "seq")


def bad_payloads(judged: DataFrame) -> DataFrame:
    """(log_offset, payload, reason) of the rejected payloads."""
    return judged.where(F.col("reason").isNotNull()).select("log_offset", "payload", "reason")


def recent_history(events: DataFrame, keep: int = HISTORY_KEPT) -> DataFrame:
    """(uid, pos, mid, score, seq): each user's ``keep`` events with the highest seq,
    pos 1 the newest. The limited rank window trims each partition before the shuffle."""
    ranked = top_k_per_group(events.select("uid", "mid", "score", "seq"), ["uid"], keep,
                             [F.col("seq").desc()], rank_col="pos")
    return ranked.select("uid", F.col("pos").cast("int").alias("pos"), "mid", "score", "seq")


def latest_events(events: DataFrame) -> DataFrame:
    """(uid, mid, seq): each user's event with the highest seq (partial aggregation)."""
    last = events.groupBy("uid").agg(F.max_by(F.struct("mid", "seq"), "seq").alias("_e"))
    return last.select("uid", "_e.mid", "_e.seq")


def stored_similarity(movie_recs: DataFrame) -> DataFrame:
    """(mid, sim_mid, score) of stored similar-movie lists (mid, recs), at any score. Of entries that
    repeat a movie the last counts; entries with a null part are left out."""
    entries = movie_recs.select("mid", F.posexplode("recs").alias("_pos", "_e")).where(
        "_e.mid IS NOT NULL AND _e.score IS NOT NULL")
    return entries.groupBy("mid", F.col("_e.mid").alias("sim_mid")).agg(F.max_by("_e.score", "_pos").alias("score"))


def replayed_lists(events: DataFrame, ratings: DataFrame, sim: DataFrame) -> DataFrame:
    """(uid, recs): the real-time list of every user with an event, computed in one go from all events."""
    rated = ratings.select("uid", "mid").unionByName(events.select("uid", "mid"))
    scores = stream_scores(stream_candidates(latest_events(events), sim, rated), recent_history(events), sim)
    return events.select("uid").distinct().join(pack_recs(scores, "uid"), "uid", "left").select(
        "uid", F.coalesce("recs", F.array().cast(RECS)).alias("recs"))


def count_events(events: DataFrame, stretch: int = 100_000) -> DataFrame:
    """The events with ``n``, their place among the events of their user, from 1.

    They are counted within stretches of the log first, so no task gets all events of a busy user.
    """
    part = events.withColumn("_part", F.floor(F.col("seq") / stretch))
    sizes = part.groupBy("uid", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("uid").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("uid").alias("uid"), F.col("_part").alias("_part"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("uid", "_part").orderBy("seq"))
    return part.withColumn("_at", place).join(starts, ["uid", "_part"]).select(
        *events.columns, (F.col("_start") + F.col("_at")).alias("n"))


def lists_after_events(events: DataFrame, ratings: DataFrame, sim: DataFrame) -> DataFrame:
    """(seq, rank, mid, score): the real-time list that each event gives its user.

    ``events`` come from ``count_events``. Every event is scored as if it were the newest, from the
    events of its user up to it; all of them at once.
    """
    nearby = split_triggers(events.select("seq", "uid", F.col("mid").alias("_src")), sim, "seq", NEIGHBOUR_BLOCK)
    first = events.groupBy(F.col("uid").alias("_uid"), F.col("mid").alias("_mid")).agg(F.min("seq").alias("_first"))
    seen = (F.col("uid") == F.col("_uid")) & (F.col("mid") == F.col("_mid")) & (F.col("_first") <= F.col("seq"))
    unrated = nearby.join(ratings.select("uid", "mid"), ["uid", "mid"], "left_anti").join(first, seen, "left_anti")
    candidates = top_scored(unrated, ["seq"], CANDIDATES, score="sim").select(F.col("seq").alias("uid"), "mid", "sim")
    # An event is in the history of the next ones of its user, itself included.
    later = events.select("uid", "mid", "score", F.posexplode(
        F.sequence(F.col("n"), F.col("n") + HISTORY_USED - 1)).alias("_pos", "n"))
    history = later.join(events.select("uid", "n", "seq"), ["uid", "n"]).select(
        F.col("seq").alias("uid"), (F.col("_pos") + 1).alias("pos"), "mid", "score")
    return stream_scores(candidates, history, sim).withColumnRenamed("uid", "seq")


def foreseen_events(events: DataFrame, ratings: DataFrame, sim: DataFrame) -> DataFrame:
    """(seq, uid, mid, list_size, position): where the movie of each event stood in the list that its
    user had just before; ``events`` as in ``lists_after_events``."""
    after = events.select("uid", (F.col("n") + 1).alias("n"), F.col("seq").alias("_seq"))
    pairs = events.join(after, ["uid", "n"]).select(F.col("seq").alias("_next"), F.col("mid").alias("_asked"), "_seq")
    lists = lists_after_events(events, ratings, sim)
    found = lists.join(pairs, lists["seq"] == pairs["_seq"]).groupBy("_next").agg(
        F.count(F.lit(1)).cast("int").alias("list_size"), F.min(F.when(F.col("mid") == F.col("_asked"), F.col("rank"))).alias("position"))
    return events.join(found, events["seq"] == found["_next"], "left").select(
        "seq", "uid", "mid", F.coalesce("list_size", F.lit(0)).alias("list_size"), "position")


def split_triggers(triggers: DataFrame, sim: DataFrame, key: str, block_size: int) -> DataFrame:
    """Triggers (``key``, ..., _src) with each neighbour (mid, sim) of their movie.

    Many triggers can share one movie, so the join cuts a hot movie's triggers and neighbours into
    sub-blocks (``split_join``) instead of emitting all of their pairs from one task."""
    nbrs = sim.select(F.col("mid").alias("_src"), F.col("sim_mid").alias("mid"), F.col("score").alias("sim"))
    return split_join(triggers, nbrs, "_src", key, "mid", triggers.groupBy("_src").agg(F.count(F.lit(1)).alias("_n")),
                      nbrs.groupBy("_src").agg(F.count(F.lit(1)).alias("_n")), block_size)


def stream_candidates(triggers: DataFrame, sim: DataFrame | MovieVectors, rated: DataFrame, k: int = CANDIDATES,
                      block_size: int = NEIGHBOUR_BLOCK) -> DataFrame:
    """(uid, mid, sim): the k most similar neighbours of each trigger's movie that the
    user has not rated (removed *before* the top k), ties to the smaller mid.

    ``sim`` is a table of similar movies, or their vectors, with neighbours above ``MIN_SIM``."""
    if isinstance(sim, MovieVectors):
        near = sim.nearest(triggers.select("uid", F.col("mid").alias("_src")), "uid", k, MIN_SIM, exclude=rated)
        return near.select("uid", "mid", F.col("score").alias("sim"))
    neighbours = split_triggers(triggers.select("uid", F.col("mid").alias("_src")), sim, "uid", block_size)
    unrated = neighbours.join(rated.select("uid", "mid").distinct(), ["uid", "mid"], "left_anti")
    ranked = top_scored(unrated, ["uid"], k, score="sim")
    return ranked.select("uid", "mid", "sim")


def stream_scores(candidates: DataFrame, history: DataFrame, sim: DataFrame | MovieVectors, used: int = HISTORY_USED,
                  min_sim: float = MIN_SIM) -> DataFrame:
    """(uid, rank, mid, score) for the candidates against each user's ``used`` newest
    history entries (m, r) with sim(q, m) > ``min_sim``:

        sum(sim * r) / |R| + log10(max(1, #r > 3)) - log10(max(1, #r <= 3))

    A candidate without such an entry is dropped; repeated entries each count.
    """
    recent = history.where(F.col("pos") <= used).select("uid", F.col("mid").alias("_m"), F.col("score").alias("_r"))
    asked = candidates.select("uid", F.col("mid").alias("_q"))
    if isinstance(sim, MovieVectors):
        related = sim.related(asked, recent).where(F.round("_s", SCORE_DECIMALS) > min_sim)
    else:
        links = sim.where(F.round("score", SCORE_DECIMALS) > min_sim).select(
            F.col("mid").alias("_q"), F.col("sim_mid").alias("_m"), F.col("score").alias("_s"))
        related = asked.join(recent, "uid", "inner").join(links, ["_q", "_m"], "inner")
    agg = related.groupBy("uid", "_q").agg(
        F.sum(F.col("_s") * F.col("_r")).alias("_num"), F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_r") > 3).alias("_hi"), F.count_if(F.col("_r") <= 3).alias("_lo"))
    score = (F.col("_num") / F.col("_n") + F.log10(F.greatest(F.lit(1), F.col("_hi")))
             - F.log10(F.greatest(F.lit(1), F.col("_lo"))))
    scored = agg.select("uid", F.col("_q").alias("mid"), score.alias("score"))
    ranked = top_scored(scored, ["uid"], None)
    return ranked.select("uid", F.col("rank").cast("int").alias("rank"), "mid", "score")
