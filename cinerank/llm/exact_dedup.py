"""Exact deduplication of texts that stays even when one text makes up much of the table.

A frequent-items sketch (a Misra-Gries summary, merged over all partitions) names the
digests that may be frequent. Their exact sizes are counted with map-side aggregation and
broadcast, so rows of a frequent text never meet in one task. All other digests are
grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.session import materialize

# Digests the sketch tracks. A text is sure to be found when it holds more than about
# one in TRACKED / 3 of all rows; at most REPORTED winners are broadcast.
TRACKED = 16384
REPORTED = 4096


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, keep_id, group_size, kept, text_sha256.

    Texts are equal when their UTF-8 bytes are equal; a null text counts as empty. Of equal
    texts the row with the largest id stays. A null id is never larger than another id; a
    group of null ids has a null keep_id. Repeated rows with the same id are all marked kept
    when that id stays. Other columns of ``docs`` are ignored; an empty table gives an empty
    result.
    """
    digests = materialize(
        docs.select(F.col(id_col).alias("_id"),
                    F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("_sha")),
        "text_digests")

    suspects = (digests.agg(F.expr(f"approx_top_k(_sha, {REPORTED}, {TRACKED})").alias("top"))
                .select(F.explode("top.item").alias("_sha")))
    frequent = (digests.join(F.broadcast(suspects), "_sha", "left_semi")
                .groupBy("_sha").agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
                .where("_size > 1"))
    frequent = materialize(frequent, "frequent_digests")

    marked = digests.join(F.broadcast(frequent), "_sha", "left")
    whole = Window.partitionBy("_sha")
    rare = (marked.where("_size is null")
            .withColumn("_keep", F.max("_id").over(whole))
            .withColumn("_size", F.count(F.lit(1)).over(whole)))
    return marked.where("_size is not null").unionByName(rare).select(
        F.col("_id").alias(id_col),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_sha").alias("text_sha256"))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only the largest id is kept.

    A null text counts as empty. A row without an id stays only where no equal text has one.
    Rows are told apart by id and text, so an id that stands on two texts loses neither; of rows
    that repeat both, one stays.
    """
    groups = group_equal_texts(docs, id_col, text_col)
    same = [F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha")]
    dropped = groups.where("not kept").select(same).distinct()
    repeated = (groups.where("kept and group_size > 1").select(same).groupBy("_id", "_sha")
                .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))

    def matches(rows: DataFrame) -> Column:
        digest = F.sha2(F.coalesce(docs[text_col], F.lit("")).cast("binary"), 256)
        return docs[id_col].eqNullSafe(rows["_id"]) & (digest == rows["_sha"])

    # Only rows that repeat are shuffled to drop all but one of them.
    some = docs.join(repeated, matches(repeated), "left_semi")
    once = some.withColumn("_text", F.coalesce(text_col, F.lit(""))).dropDuplicates([id_col, "_text"]).select(*docs.columns)
    gone = dropped.unionByName(repeated)
    return docs.join(gone, matches(gone), "left_anti").unionByName(once)


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group every row of the ``documents`` table by its whole text."""
    return group_equal_texts(spark.read.parquet(f"{root}/documents.parquet"))


EQUAL_DOCUMENTS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
