"""Quality rules for documents, in DataFrame expressions only.

Counting rules reject very short and very repetitive texts. For the others a log-likelihood
ratio decides: how much more likely the text's n-grams are in trusted documents than in the
raw corpus. The n-grams are all runs of three characters of each word, its edges included,
hashed into a fixed number of buckets, so both multinomials have a fixed size, cover every
document and also score words never seen before. The ratio is averaged over the n-grams of
a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
# Labelled documents that at most stand for trusted text.
TRUSTED_SAMPLE = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Mean log ratio per n-gram below which a text is rejected. Ordinary prose lies near 0, also
# where their labels were held out; random letters and symbol noise lie below -0.7.
MIN_RATIO = -0.5

WORDS = r"array_remove(split(coalesce({text}, ''), '[\\x20\\x09-\\x0D]+'), '')"


def word_grams(words: Column) -> Column:
    """All runs of three characters of each word, where a word has a space on either side."""
    return F.regexp_extract_all(F.concat(F.lit(" "), words, F.lit(" ")), F.lit(r"(?s)(?=(.[^\x20].))"), F.lit(1))


def bucket_of(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(BUCKETS)).cast("int")


def trusted_ids(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Ids of at most TRUSTED_SAMPLE documents labelled as good, chosen by hash."""
    return (labels.where("quality = 1").where(F.col(id_col).isNotNull()).select(id_col).distinct()
            .orderBy(F.xxhash64(id_col), id_col).limit(TRUSTED_SAMPLE))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row with an array: the log ratio of trusted to raw frequency of each bucket.

    Counts are smoothed by one, and cover all rows of ``docs`` and all their text.
    """
    marks = trusted.select(F.col(id_col).alias("_trusted")).distinct()
    counts = (docs.select(F.col(id_col).alias("_id"), F.expr(WORDS.format(text=f"`{text_col}`")).alias("_words"))
              .join(F.broadcast(marks), F.col("_id") == F.col("_trusted"), "left")
              .select("_trusted", F.explode_outer("_words").alias("word")).where("word is not null")
              # Each distinct word is taken apart once.
              .groupBy("word").agg(F.count("_trusted").alias("target"), F.count(F.lit(1)).alias("raw"))
              .select("target", "raw", F.explode(word_grams(F.col("word"))).alias("gram"))
              .groupBy(bucket_of(F.col("gram")).alias("bucket"))
              .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")))
    every = docs.sparkSession.range(BUCKETS).selectExpr("cast(id as int) as bucket", "0L as target", "0L as raw")
    return (counts.unionByName(every).groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
            .agg(F.sort_array(F.collect_list(F.struct("bucket", "target", "raw"))).alias("all"),
                 F.sum("target").alias("targets"), F.sum("raw").alias("raws"))
            .selectExpr(f"""transform(all, b -> ln((b.target + 1) / (targets + {BUCKETS}))
                                              - ln((b.raw + 1) / (raws + {BUCKETS}))) as ratios"""))


def _judge(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row of ``docs`` as a struct ``_row``, with its counts and verdict."""
    ratios = bucket_ratios(docs, trusted_ids(labels, id_col), id_col, text_col).scalar()
    blank = r"'[^\\x20\\x09-\\x0D]'"
    split = docs.select(F.struct("*").alias("_row"), F.coalesce(text_col, F.lit("")).alias("_text")) \
        .withColumns({
            "_words": F.expr(WORDS.format(text="_text")),
            "_lines": F.expr(f"filter(split(_text, '\\n'), line -> line rlike {blank})")})
    # A window is known by the hash of its three words. Only texts with a repeated window
    # go on to the positions.
    windows = split.withColumn("_windows", F.expr(
        """slice(transform(_words, (word, i) -> xxhash64(word, get(_words, i + 1), get(_words, i + 2))),
                 1, greatest(size(_words) - 2, 0))"""))
    placed = windows.withColumn("_placed", F.expr(
        """if(size(array_distinct(_windows)) = size(_windows), array(),
              sort_array(transform(_windows, (w, i) -> struct(w as w, i as i))))"""))
    repeated = placed.withColumn("_repeated", F.expr(
        """sort_array(transform(
             filter(_placed, (x, k) -> x.w <=> get(_placed, k - 1).w or x.w <=> get(_placed, k + 1).w),
             x -> x.i))"""))
    judged = repeated.withColumn("_ratios", ratios).select(
        "_row",
        F.expr("cast(size(_words) as long)").alias("n_words"),
        F.expr("cast(length(array_join(_words, '')) as long)").alias("word_chars"),
        F.expr("cast(length(_text) - length(translate(_text, '#*$%&|<>', '')) as long)").alias("n_symbols"),
        F.expr("cast(size(_lines) - size(array_distinct(_lines)) as long)").alias("n_dup_lines"),
        F.expr("""aggregate(transform(_repeated, (p, k) -> least(3, coalesce(get(_repeated, k + 1) - p, 3))),
                            0L, (total, covered) -> total + covered)""").alias("n_repeat_words"),
        # A word has as many n-grams as characters.
        (F.aggregate(word_grams(F.array_join("_words", " ")), F.lit(0.0),
                     lambda total, gram: total + F.get("_ratios", bucket_of(gram)))
         / F.expr("nullif(length(array_join(_words, '')), 0)")).alias("log_ratio"),
    ).withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")) \
        .withColumn("kept", F.expr(f"not base_failed and coalesce(log_ratio >= {MIN_RATIO}, false)"))
    # A filter on the result must not be pushed below: it would split the text anew for
    # every word. Nothing is pushed through a generator.
    return judged.select(F.explode_outer(F.array(F.struct("*"))).alias("_one")).select("_one.*")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, counts, base_failed, log_ratio, kept.

    Words are runs without ASCII white space. n_symbols counts the characters ``#*$%&|<>``;
    n_dup_lines the lines with a word that repeat an earlier line; n_repeat_words the words
    inside three-word windows that occur more than once in the text. A null text counts as
    empty, has a null log_ratio and fails. Without trusted documents every ratio measures
    only distance from an even spread, and still has a value. In a corpus of fewer n-grams than
    BUCKETS, smoothing lowers the ratio of all texts unless most documents are trusted. Null ids
    and repeated rows are judged row by row, very long texts as a whole. An empty table gives an
    empty result.
    """
    return _judge(docs, labels, id_col, text_col).select(F.col(f"_row.{id_col}"), "n_words", "word_chars", "n_symbols",
                                                         "n_dup_lines", "n_repeat_words", "log_ratio", "base_failed",
                                                         "kept")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns."""
    return _judge(docs, labels, id_col, text_col).where("kept").select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"),
                         spark.read.parquet(f"{root}/labels.parquet"))
