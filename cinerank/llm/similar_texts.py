"""Joins documents whose sets of word n-grams overlap by a given share (Jaccard).

Equal sets are first folded into one. Each remaining set enters a number of signature
trees, chosen by small groups of its minimum hashes, so that sets as similar as asked meet
in one of them except with a probability of MISS. A tree's nodes hold the combined bitmap
and the range of sizes of the sets below. Two nodes are compared only while their bitmaps
and sizes allow an overlap large enough, and not at all once everything below them is
linked. Every link rests on an exact count of the common n-grams.

A group too large for one tree is dealt into parts that have some members in common. What
these tie together needs no further comparison, so only sets outside the group's largest
component meet the other parts, and the cost of near copies grows with their number.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.texts import map_rows
from cinerank.session import materialize

# Chance that two sets of exactly the asked similarity share no tree.
MISS = 1e-10
HASHES_PER_TREE = 3
LEAF = 16
# Sets and n-grams in a part of a tree; larger groups are dealt into several.
TREE_SETS = 4096
TREE_GRAMS = 1 << 23
# Sets that all parts of a group have in common, on average.
SHARED_SETS = 64
# Bytes of the bitmaps of a tree at most; smaller bitmaps only prune less.
BITMAP_BYTES = 1 << 26
# Bits for each document in the filter for documents that share a tree, and in all: 64 MB.
# A fuller filter lets through more texts than needed.
BITS_EACH = 8
FILTER_BITS = 1 << 29

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def ngram_set(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams; capital A-Z count as small letters.

    A text with fewer words than ``size`` has one n-gram of all its words; one without words
    has none.
    """
    words = text.encode().lower().split()  # bytes: splits and lowers ASCII only
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(size, len(words))
    grams = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        grams = (grams ^ hashes[k:len(hashes) - width + 1 + k]) * _MIX[0]
        grams ^= grams >> np.uint64(29)
    return np.unique(grams * _MIX[1])


def tree_count(percent: int) -> int:
    """Trees each set enters for the chance of a missed pair to stay below MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** HASHES_PER_TREE))


def tree_keys(grams: np.ndarray, count: int) -> list[int]:
    """Keys of the trees that a set enters: digests of groups of minimum hashes."""
    factors = np.random.default_rng(11).integers(1, 2**63, size=count * HASHES_PER_TREE, dtype=np.uint64) * 2 + 1
    lowest = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 2048):
        part = grams[start:start + 2048] * factors[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    groups = lowest.reshape(count, HASHES_PER_TREE)
    return [xxhash.xxh3_64_intdigest(group.tobytes(), seed=i) - 2**63 for i, group in enumerate(groups)]


def probably_in(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``members``, and a few others.

    The ids are hashed into a bitmap of FILTER_BITS bits at most, which is broadcast, so no
    text is shuffled to find out that it is not needed.
    """
    count = members.agg(F.approx_count_distinct("id")).first()[0]
    bits = min(FILTER_BITS, 1 << (BITS_EACH * count + 1).bit_length())

    def place(id_col: str) -> Column:
        return F.pmod(F.xxhash64(id_col), F.lit(bits))

    bitmaps = (members.groupBy(F.bitmap_bucket_number(place("id")).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place("id"))).alias("bitmap")))
    bit = F.bitmap_bit_position(place("id"))
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("bucket", F.bitmap_bucket_number(place("id"))).join(F.broadcast(bitmaps), "bucket")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select("id", "text"))


class SignatureTree:
    """Binary tree over sets: nodes hold combined bitmaps, size ranges and hash collisions."""

    def __init__(self, sets: list[np.ndarray], width: int):
        self.sizes = np.array([len(grams) for grams in sets])
        self.bits = np.zeros((len(sets), width // 64), dtype=np.uint64)
        for row, grams in zip(self.bits, sets, strict=True):
            place = grams % np.uint64(width)
            np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        # Common n-grams can outnumber common bits by no more than a set's own collisions.
        self.hidden = self.sizes - np.bitwise_count(self.bits).sum(axis=1)
        self.root = self._node(0, len(sets))

    def _node(self, start: int, end: int) -> tuple:
        inner = ()
        if end - start > LEAF:
            middle = (start + end) // 2
            inner = (self._node(start, middle), self._node(middle, end))
            bits = inner[0][2] | inner[1][2]
        else:
            bits = np.bitwise_or.reduce(self.bits[start:end], axis=0)
        sizes = self.sizes[start:end]
        return start, end, bits, int(sizes.min()), int(sizes.max()), int(self.hidden[start:end].max()), inner


def tree_links(ids: list[int], sets: list[np.ndarray], percent: int, known: list | None = None) -> list[tuple[int, int]]:
    """Links between sets that overlap enough, as few as keep the same sets connected.

    ``known`` names for each set the component it is already in; links inside one are left out.
    """
    names = {name: i for i, name in enumerate(dict.fromkeys(known or ids))}
    group = [names[name] for name in known or ids]
    order = sorted(range(len(sets)), key=lambda i: (known is not None and group[i], len(sets[i]), int(sets[i][0]), ids[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    group = np.array([group[i] for i in order])
    width = 64 << max(0, (max(map(len, sets)) // 16).bit_length())
    # A tree holds one bitmap for each set, and compares all pairs of two leaves at once.
    affordable = 8 * BITMAP_BYTES // max(len(sets), LEAF * LEAF)
    tree = SignatureTree(sets, max(64, min(width, 1 << affordable.bit_length() - 1)))
    links = []

    def possible(common, sizes):
        # 100 * common >= percent * union, with union = sizes - common
        return (100 + percent) * common >= percent * sizes

    def compare(a: tuple, b: tuple) -> None:
        a_start, a_end, a_bits, a_low, a_high, a_hidden, a_inner = a
        b_start, b_end, b_bits, b_low, b_high, b_hidden, b_inner = b
        if percent * b_low > 100 * a_high or percent * a_low > 100 * b_high:
            return
        one = group[a_start]
        if group[b_end - 1] == one and (group[a_start:a_end] == one).all() and (group[b_start:b_end] == one).all():
            return
        if not possible(int(np.bitwise_count(a_bits & b_bits).sum()) + min(a_hidden, b_hidden), a_low + b_low):
            return
        if a_inner or b_inner:
            if a is b:
                compare(a_inner[0], a_inner[0])
                compare(a_inner[0], a_inner[1])
                compare(a_inner[1], a_inner[1])
            elif a_inner and (not b_inner or a_end - a_start >= b_end - b_start):
                compare(a_inner[0], b)
                compare(a_inner[1], b)
            else:
                compare(a, b_inner[0])
                compare(a, b_inner[1])
            return
        common = np.bitwise_count(tree.bits[a_start:a_end, None] & tree.bits[None, b_start:b_end]).sum(axis=2)
        hidden = np.minimum(tree.hidden[a_start:a_end, None], tree.hidden[None, b_start:b_end])
        sizes = tree.sizes[a_start:a_end, None] + tree.sizes[None, b_start:b_end]
        for i, j in np.argwhere(possible(common + hidden, sizes)):
            x, y = a_start + int(i), b_start + int(j)
            if (x < y or a is not b) and group[x] != group[y]:
                both = np.intersect1d(sets[x], sets[y], assume_unique=True)
                if possible(len(both), len(sets[x]) + len(sets[y])):
                    links.append((ids[x], ids[y]))
                    group[group == group[y]] = group[x]

    compare(tree.root, tree.root)
    return links


def parts_of(sets: str, grams: str) -> Column:
    """Parts into which a number of sets with a number of n-grams in all are dealt."""
    return F.greatest(F.ceil(F.col(sets) / TREE_SETS), F.ceil(F.col(grams) / TREE_GRAMS)).cast("int")


def across_parts(members: DataFrame, components: DataFrame) -> DataFrame:
    """Deals the sets of large groups over trees in which all of them meet but those that are
    already in the group's largest component: id, digest, key, part, other, component."""
    named = materialize(members.join(components.withColumnRenamed("node", "digest"), "digest", "left")
                        .withColumn("component", F.coalesce("component", "digest")), "tree_components")
    sizes = (named.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("grams"))
             .groupBy("key").agg(F.max(F.struct("size", "grams", "component")).alias("largest"),
                                 F.sum("size").alias("size"), F.sum("grams").alias("grams"))
             .select("key", F.col("largest.component").alias("largest"), (F.col("size") - F.col("largest.size")).alias("size"),
                     (F.col("grams") - F.col("largest.grams")).alias("grams"))
             .where("size > 0").select("key", "largest", parts_of("size", "grams").alias("others")))
    # The largest component takes the parts from 0, all other sets those from ``parts``.
    linked, parts, others = F.col("component") == F.col("largest"), F.col("parts"), F.col("others")
    place = F.xxhash64("digest")
    return materialize(
        named.drop("size").join(sizes, "key")
        .withColumn("own", F.when(linked, F.pmod(place, parts)).otherwise(parts + F.pmod(place, others)).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.when(linked, parts).otherwise(F.lit(0)), parts + others - 1)))
        .select("id", "digest", "key", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"),
                "component"), "tree_members")


def compare_texts(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: its id, a hash of its text, n (size of its set), and first,
    the id and hash of the first document of its group; null for a text without words."""
    trees = tree_count(percent)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def digest_of(grams: np.ndarray) -> bytes | None:
        return xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None

    def describe(rows):
        for key, text, known_as in rows:
            grams = ngram_set(text or "", words)
            yield key, known_as, len(grams), digest_of(grams), tree_keys(grams, trees) if len(grams) else []

    described = materialize(map_rows(texts.withColumn("hash", text_hash("text")), describe,
                                     f"id {kind}, hash long, n long, digest binary, keys array<long>"), "ngram_sets")
    # Rows without an id come last.
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "hash")
    classes = materialize(described.where("digest is not null").groupBy("digest")
                          .agg(F.min(rank).alias("first"), F.any_value("keys").alias("keys"), F.any_value("n").alias("n")),
                          "ngram_classes")

    entries = classes.select("first.id", "digest", "n", F.explode("keys").alias("key"))
    # Trees with the same members are the same tree; one of them is enough.
    shared = (entries.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("grams"),
                                         F.bit_xor(F.xxhash64("digest")).alias("members"),
                                         F.sum(F.xxhash64("digest", F.lit(1)).cast("decimal(38)")).alias("sum"))
              .where("size > 1").groupBy("size", "grams", "members", "sum").agg(F.min("key").alias("key")))
    members = materialize(entries.join(shared.select("key", "size", parts_of("size", "grams").alias("parts")), "key"),
                          "tree_members")

    def gather(rows):
        for _, text in rows:
            grams = ngram_set(text or "", words)
            yield digest_of(grams), grams.tobytes()

    def link(rows):
        for _, tree in itertools.groupby(rows, key=lambda row: row[:3]):
            found = {row[3]: (np.frombuffer(row[5], dtype=np.uint64), row[4]) for row in tree}
            if len(found) > 1:
                sets, known = zip(*found.values(), strict=True)
                yield from tree_links(list(found), list(sets), percent, None if None in known else list(known))

    def links(placed: DataFrame) -> DataFrame:
        sets = map_rows(probably_in(texts, placed), gather, "digest binary, grams binary", chunk=256)
        grown = (placed.join(sets, "digest").select("key", "part", "other", "digest", "component", "grams")
                 .repartition("key", "part", "other").sortWithinPartitions("key", "part", "other"))
        return map_rows(grown, link, "a binary, b binary")

    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    in_all = F.pmod(F.xxhash64("digest", F.lit(1)), F.ceil(F.col("size") / SHARED_SETS)) == 0
    own_part = F.array(F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int"))
    components = connected_components(links(
        members.withColumn("part", F.explode(F.when(in_all, all_parts).otherwise(own_part)))
        .select("id", "digest", "key", "part", F.lit(0).alias("other"), F.lit(None).cast("binary").alias("component"))))

    dealt = members.where("parts > 1")
    if not dealt.isEmpty():
        components = connected_components(components.unionByName(
            links(across_parts(dealt, components)).toDF("node", "component")))

    named = materialize(classes.select("digest", "first").join(components.withColumnRenamed("node", "digest"), "digest", "left")
                        .withColumn("component", F.coalesce("component", "digest")), "ngram_components")
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    return described.join(named.select("digest", "component").join(firsts, "component"), "digest", "left").select(
        "id", "hash", "n", "first")


def text_hash(text_col: Column | str) -> Column:
    """Tells texts with the same id apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_shingles, component_id.

    Two documents link when ``100 * common >= percent * union`` of their n-gram sets;
    component_id is the smallest id that links lead to. A null or empty text, and one
    without words, has no n-grams and no links. A very long text is compared as a whole. Rows
    without an id link like others; a group of such rows alone has a null component_id. Rows
    that repeat an id are compared each by its own text. Other columns are ignored; an empty
    table gives an empty result.
    """
    return compare_texts(docs, words, percent, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"))


def keep_one_of_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that link, directly or not, to one with a smaller id.

    Texts without words stay. Rows without an id go first; where an id stands on several
    texts, each is judged by itself. Rows that repeat both id and text stay or go together.
    """
    first = F.col("first")
    dropped = (compare_texts(docs, words, percent, id_col, text_col)
               .where(first.isNotNull() & ~(first["id"].eqNullSafe(F.col("id")) & (first["hash"] == F.col("hash"))))
               .select(F.col("id").alias("_id"), F.col("hash").alias("_hash")).distinct())
    return docs.join(dropped, docs[id_col].eqNullSafe(F.col("_id")) & (text_hash(docs[text_col]) == F.col("_hash")), "left_anti")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
