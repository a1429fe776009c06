"""Near-duplicate documents through an inverted join of MinHash coordinates.

A document is the set of its word shingles.  Its signature has one minimum
per coordinate; two documents agree in a coordinate with the probability of
their Jaccard similarity.  Documents are posted under each coordinate-value
pair, and a pair of documents is a candidate when it agrees in at least a
threshold number of coordinates.  The threshold is set so low that a pair at
the wanted similarity misses it once in a million.

Four things keep the join small:

* Documents with equal shingle sets form one class with one representative,
  so a text copied a million times is posted once.
* Prefix: a pair with t of K agreements shares one of the K - t + 1 rarest
  postings of either side, so only those are joined.  A document with fewer
  than t postings that anybody else has is left out at once.
* Support: a document can only reach the similarity if as large a part of its
  shingles is shared with anybody at all.  This removes documents that merely
  quote common passages, and copies with too many changes of their own.
* Skip: a few rounds compare every document only with one document drawn from
  each of its postings.  In a large group of near copies that already links
  nearly all of them into one component, and members of one component are
  never paired again.  The last round pairs the documents outside a posting's
  largest component with all others of the posting, so no link is lost.
* Differences: in the last round, documents of a long posting are not paired with
  each other.  Each is compared with one hub, the posting's most typical
  document.  Two documents of which one is unlike the hub can only be alike if
  they differ from the hub in the same shingles, so they are joined on those,
  rarest first.  Edited copies of one text seldom share their edits.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buzzscope.llm.words import SOLID, distinct, shingle_sets, slices, windows, words
from buzzscope.operators.graphs import connected_components
from buzzscope.session import saved

COORDINATES = 64
DRAWS = 2
#: Documents of longer postings meet through their differences from a hub.
LONG_POSTING = 8
MISS_RATE = 1e-6


def match_threshold(similarity: float, coordinates: int = COORDINATES, miss_rate: float = MISS_RATE) -> int:
    """The largest number of agreements that a pair of this similarity misses
    with a probability of at most ``miss_rate``."""
    below = 0.0
    for t in range(coordinates + 1):
        below += math.comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        if below > miss_rate:
            return max(t, 1)
    return coordinates


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    percent: int = 85,
    kept_bytes: np.ndarray = SOLID,
    coordinates: int = COORDINATES,
) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text; further columns are
    ignored): doc_id, n_shingles, component_id, kept.

    Documents are linked when 100 * intersection >= percent * union of their
    sets of ``shingle_words``-word shingles.  component_id is the least doc_id
    that links reach, kept says that the row has that id.

    A text with fewer words, but not none, is one shingle.  Null, empty and
    wordless texts have no shingle and are linked with nothing.  Rows that
    repeat a doc_id count as linked.  A row without doc_id takes its
    component from documents with the same shingle set, or has none; it is
    kept only in the latter case."""
    source = documents.select("doc_id", "text")
    signed = saved(_signatures(source, shingle_words, kept_bytes, coordinates), "signatures")
    classes = saved(
        signed.where(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"),
        ),
        "classes",
    )
    least = match_threshold(percent / 100, coordinates)
    named = classes.where(F.col("doc_id").isNotNull()).select("doc_id", "n_shingles", "signature")
    posts = saved(_prefix_posts(named, least, coordinates), "posts")
    # The hint keeps one plan at every size: ids that fit in memory today may not tomorrow.
    wanted = posts.select("doc_id").distinct().hint("merge")
    texts = saved(source.where("text is not null").join(wanted, "doc_id", "left_semi"), "texts")
    shared = _shared_shingles(texts, shingle_words, kept_bytes)
    posts = posts.join(shared, "doc_id").where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    posts = saved(posts.drop("n_shared"), "posts")

    links = None
    for draw in range(DRAWS + 1):
        placed = posts.withColumn("home", F.col("doc_id"))
        if links is not None:
            components = connected_components(links).select(F.col("node").alias("doc_id"), "component")
            placed = posts.join(components, "doc_id", "left")
            placed = placed.select(*posts.columns, F.coalesce("component", "doc_id").alias("home"))
        if draw < DRAWS:
            pairs = _drawn_pairs(placed, draw, percent)
        else:
            mixed = saved(_mixed_postings(placed), "mixed")
            differences = _differences(_hubs(mixed), texts, shingle_words, percent, kept_bytes)
            differences = saved(differences, "differences")
            links = links.union(differences.where("alike").select(F.least("doc_id", "hub"), F.greatest("doc_id", "hub")))
            pairs = _remaining_pairs(mixed.where(F.col("n") <= LONG_POSTING), percent)
            pairs = pairs.union(_pairs_by_differences(differences, percent)).distinct()
        found = _confirmed(_agreeing(pairs, named, least), texts, shingle_words, percent, kept_bytes)
        found = saved(found, "links")
        links = found if links is None else links.union(found)
    joined = connected_components(links).select(F.col("node").alias("doc_id"), "component")

    homes = classes.join(joined, "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    found = signed.join(homes, "set_key", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    )


def _signatures(source: DataFrame, size: int, kept: np.ndarray, coordinates: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a digest of the shingle set) and the
    signature of every text."""
    factors = np.random.default_rng(20).integers(0, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    schema = "doc_id bigint, n_shingles bigint, set_key binary, signature array<int>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), kept)
                hashes, at = windows(found, size)
                edges = np.searchsorted(at, found.first)
                full = np.flatnonzero(edges[1:] > edges[:-1])
                minima = np.zeros((part.num_rows, coordinates), dtype=np.int32)
                if len(full):
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(hashes * factor, edges[full])
                        minima[full, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
                sets = [distinct(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                ends = np.arange(0, minima.size + 1, coordinates, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.ListArray.from_arrays(ends, minima.ravel()),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "signature"],
                )

    return source.mapInArrow(sign, schema)


def _prefix_posts(named: DataFrame, least: int, coordinates: int) -> DataFrame:
    """(doc_id, n_shingles, post): the postings under which a document can
    meet another that agrees in at least ``least`` coordinates."""
    place = F.shiftleft(F.col("pos").cast("bigint"), 32)
    all_posts = named.select("doc_id", "n_shingles", F.posexplode("signature").alias("pos", "value")).select(
        "doc_id", "n_shingles", (place + F.col("value")).alias("post")
    )
    common = all_posts.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = all_posts.join(common, "post")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "post"))
    n_shared = F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    ranked = shared.select("doc_id", "n_shingles", "post", rank.alias("rank"), n_shared.alias("n_shared"))
    return ranked.where(F.col("rank") <= F.col("n_shared") - F.lit(least - 1)).select("doc_id", "n_shingles", "post")


def _shared_shingles(texts: DataFrame, size: int, kept: np.ndarray) -> DataFrame:
    """(doc_id, n_shared): how many of a text's shingles other texts have too."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), size, kept)
                ids = np.repeat(part.column("doc_id").to_numpy(), [len(s) for s in sets])
                hashes = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes)], names=["doc_id", "shingle"])

    shingles = texts.mapInArrow(unfold, "doc_id bigint, shingle bigint")
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    return shingles.join(common, "shingle").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_shared"))


def _pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of documents that share a posting but no component and
    whose set sizes allow the similarity."""
    left = left.select("post", *[F.col(c).alias(f"left_{c}") for c in ("doc_id", "n_shingles", "home")])
    sizes = F.least("left_n_shingles", "n_shingles") * 100 >= F.greatest("left_n_shingles", "n_shingles") * percent
    apart = F.col("left_home") != F.col("home")
    met = left.join(right, (left["post"] == right["post"]) & apart & sizes)
    return met.select(
        F.least("left_doc_id", "doc_id").alias("a"), F.greatest("left_doc_id", "doc_id").alias("b")
    ).distinct()


def _drawn_pairs(placed: DataFrame, draw: int, percent: int) -> DataFrame:
    """Every document with one drawn from each of its postings.  The draw
    depends on ids alone, so a task that is run again draws the same."""
    order = F.xxhash64("doc_id", "post", F.lit(draw))
    drawn = placed.groupBy("post").agg(F.min_by(F.struct("doc_id", "n_shingles", "home"), order).alias("one"))
    return _pairs(drawn.select("post", "one.*"), placed, percent)


def _mixed_postings(placed: DataFrame) -> DataFrame:
    """The postings whose documents are in several components, with their length n
    and ``largest``, the component with most of them."""
    counts = placed.groupBy("post", "home").agg(F.count(F.lit(1)).alias("n"))
    mixed = counts.groupBy("post").agg(
        F.max_by("home", F.struct("n", "home")).alias("largest"), F.count(F.lit(1)).alias("homes"), F.sum("n").alias("n")
    )
    return placed.join(mixed.where("homes > 1").drop("homes"), "post")


def _remaining_pairs(mixed: DataFrame, percent: int) -> DataFrame:
    """Every document outside its posting's largest component with all
    documents of the posting that are in other components."""
    return _pairs(mixed.where("home <> largest"), mixed.drop("n", "largest"), percent)


def _hubs(mixed: DataFrame) -> DataFrame:
    """(doc_id, hub, home): every document of a long posting with the posting's hub,
    the one whose postings are longest in sum."""
    long = mixed.where(F.col("n") > LONG_POSTING)
    weights = long.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    hubs = long.join(weights, "doc_id").groupBy("post")
    hubs = hubs.agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("hub"))
    return long.join(hubs, "post").where("doc_id <> hub").select("doc_id", "hub", "home").distinct()


def _differences(members: DataFrame, texts: DataFrame, size: int, percent: int, kept: np.ndarray) -> DataFrame:
    """``members`` with n_shingles, the shingles that only one of document and hub has,
    and whether the two are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hubs = part.column("hub_text").dictionary_encode()
                hub_sets, at = shingle_sets(hubs.dictionary, size, kept), hubs.indices.to_numpy()
                sets = shingle_sets(part.column("text"), size, kept)
                only = [np.setxor1d(own, hub_sets[i], assume_unique=True) for own, i in zip(sets, at, strict=True)]
                total = np.array([len(own) + len(hub_sets[i]) for own, i in zip(sets, at, strict=True)])
                apart = np.array([len(one) for one in only])
                columns = [part.column(name) for name in ("doc_id", "hub", "home")]
                columns += [pa.array([len(own) for own in sets], pa.int64())]
                columns += [pa.array([one.view(np.int64) for one in only], pa.list_(pa.int64()))]
                columns += [pa.array(_near_enough(apart, total, percent))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "hub", "home", "n_shingles", "only", "alike"])

    hub_texts = texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text"))
    both = members.join(texts, "doc_id").join(hub_texts, "hub").select("doc_id", "hub", "home", "text", "hub_text")
    schema = "doc_id bigint, hub bigint, home bigint, n_shingles bigint, only array<bigint>, alike boolean"
    return both.mapInArrow(compare, schema)


def _near_enough(apart, total, percent: int):
    """Whether two sets with ``total`` members in sum, ``apart`` of them in one set only,
    reach the similarity: 100 * intersection >= percent * union, solved for ``apart``."""
    return apart * (100 + percent) <= total * (100 - percent)


def _pairs_by_differences(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) under one hub, at least one of them unlike the hub, that can still
    share enough of their differences from it.

    Differences are ordered by how many documents have them, rarest first.  What two
    documents share behind their first common one is bounded by what follows it in
    either."""
    differences = differences.withColumn("d", F.size("only"))
    each = differences.select("hub", "doc_id", "home", "n_shingles", "alike", "d", F.explode("only").alias("shingle"))
    common = each.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    of_one = Window.partitionBy("hub", "doc_id")
    # How many differences follow this one; those that nobody else has come before all.
    follow = F.row_number().over(of_one.orderBy(F.desc("n"), F.desc("shingle"))) - 1
    shared = each.join(common, ["hub", "shingle"]).withColumn("follow", follow)
    # Two alike sets differ in at most n_shingles * (100 - percent) / percent shingles: the
    # rest of d must be shared.
    spare = F.col("d") * percent - F.col("n_shingles") * (100 - percent)
    shared = shared.where((F.col("follow") + 1) * percent >= spare)
    left = shared.where("not alike").drop("alike")
    left = left.withColumnsRenamed({name: f"left_{name}" for name in left.columns})
    most = 1 + F.least("left_follow", "follow")
    apart = F.col("left_d") + F.col("d") - 2 * most
    possible = _near_enough(apart, F.col("left_n_shingles") + F.col("n_shingles"), percent)
    same = (F.col("left_hub") == F.col("hub")) & (F.col("left_shingle") == F.col("shingle"))
    met = left.join(shared, same & (F.col("left_home") != F.col("home")) & possible)
    return met.select(F.least("left_doc_id", "doc_id").alias("a"), F.greatest("left_doc_id", "doc_id").alias("b"))


def _agreeing(pairs: DataFrame, named: DataFrame, least: int) -> DataFrame:
    """The pairs whose signatures agree in at least ``least`` coordinates."""
    for side in ("a", "b"):
        pairs = pairs.join(named.select(F.col("doc_id").alias(side), F.col("signature").alias(f"s_{side}")), side)
    agreements = F.size(F.filter(F.zip_with("s_a", "s_b", lambda x, y: x == y), lambda same: same))
    return pairs.where(agreements >= least).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int, kept: np.ndarray) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in ("text_a", "text_b"):
                coded = batch.column(column).dictionary_encode()
                sides.append((shingle_sets(coded.dictionary, size, kept), coded.indices.to_numpy()))
            (sets_a, at_a), (sets_b, at_b) = sides
            linked = []
            for i, j in zip(at_a, at_b, strict=True):
                x, y = sets_a[i], sets_b[j]
                union = len(distinct(np.concatenate([x, y])))
                linked.append(100 * (len(x) + len(y) - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` that are not near duplicates of a document
    with a lower doc_id: one of each component stays, unchanged.

    Rows that share a doc_id are one document, of which one row stays.  Rows
    without doc_id all stay."""
    found = near_duplicates(documents, shingle_words, percent)
    kept = found.where("kept and doc_id is not null").select("doc_id").distinct().hint("merge")
    rows = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rows.select(*documents.columns).union(documents.where("doc_id is null"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles of
    lower-cased words, similarity 0.85."""
    return near_duplicates(spark.read.parquet(os.path.join(root, "documents.parquet")))
