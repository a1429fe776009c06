"""Document quality by gradient-boosted trees over text statistics.

Each text is described by a few statistics: lengths, shares of kinds of
characters, and how much its words repeat.  Trees are fitted to histograms of
these statistics on a bounded sample of labelled documents, then flattened
into arrays; a batch of documents walks all trees at once in numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.llm.words import SOLID, slices, text_bytes, words

#: Most labelled documents that the trees are fitted to.
SAMPLE_ROWS = 20_000
TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.2
ACCEPTED = 0.3

CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "points": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "lines": b"\n",
}
FEATURES = ("bytes", "words", "word_length", *CHARACTERS, "distinct_words", "repeated_words", "distinct_pairs")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null is an empty text."""
    data, offsets = text_bytes(texts)
    found = words(texts, SOLID)
    n_bytes, n_words = np.diff(offsets), np.diff(found.first)
    columns = [np.log1p(n_bytes), np.log1p(n_words), n_bytes / np.maximum(n_words, 1)]
    for chars in CHARACTERS.values():
        flags = np.isin(np.arange(256), list(chars))
        columns.append(np.diff(np.append(0, np.cumsum(flags[data]))[offsets]) / np.maximum(n_bytes, 1))
    same = np.append(False, found.hashes[1:] == found.hashes[:-1])
    repeats = np.diff(np.append(0, np.cumsum(same))[found.first])
    pairs = found.hashes * np.uint64(3) + np.roll(found.hashes, 1)
    edges = list(zip(found.first[:-1], found.first[1:], strict=True))
    for values, share in ((found.hashes, None), (None, repeats), (pairs, None)):
        if share is None:
            share = np.array([len(np.unique(values[a:b])) for a, b in edges], dtype=float)
        columns.append(share / np.maximum(n_words, 1))
    return np.column_stack(columns)


@dataclass
class Forest:
    """Complete trees of one depth as arrays: inner node i of a tree has the
    children 2i + 1 and 2i + 2, the leaves follow in order."""

    prior: float
    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        rows = np.arange(len(statistics))[:, None]
        trees = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(statistics), len(self.feature)), dtype=np.int64)
        for _ in range(DEPTH if len(self.feature) else 0):
            right = statistics[rows, self.feature[trees, node]] > self.above[trees, node]
            node = 2 * node + 1 + right
        total = self.leaf[trees, node - (1 << DEPTH) + 1].sum(axis=1) if len(self.feature) else 0
        return 1 / (1 + np.exp(-(self.prior + np.broadcast_to(total, len(statistics)))))


def fit_forest(statistics: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees on the logistic loss.  Without rows, or with one label
    only, the score is the same for all texts."""
    positive = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(positive / (1 - positive)))
    inner = (1 << DEPTH) - 1
    feature, above, leaf = [], [], []
    if 0 < labels.sum() < len(labels):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in statistics.T]
        binned = np.column_stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, statistics.T, strict=True)])
        margin = np.full(len(labels), prior)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(len(labels), dtype=np.int64)
            tree_feature, tree_above = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
            for level in range(DEPTH):
                first, count = (1 << level) - 1, 1 << level
                best = np.full(count, 1e-6)
                cut_at = np.full(count, BINS)
                for f in range(binned.shape[1]):
                    at = (node - first) * BINS + binned[:, f]
                    g = np.bincount(at, slope, count * BINS).reshape(count, BINS).cumsum(axis=1)
                    h = np.bincount(at, bend, count * BINS).reshape(count, BINS).cumsum(axis=1)
                    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    gain[:, len(cuts[f]) :] = 0
                    top = gain.argmax(axis=1)
                    for n in np.flatnonzero(gain[np.arange(count), top] > best):
                        best[n], cut_at[n] = gain[n, top[n]], top[n]
                        tree_feature[first + n], tree_above[first + n] = f, cuts[f][top[n]]
                rows = np.arange(len(labels))
                node = 2 * node + 1 + (binned[rows, tree_feature[node]] > cut_at[node - first])
            at = node - inner
            values = RATE * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + 1)
            margin += values[at]
            feature.append(tree_feature)
            above.append(tree_above)
            leaf.append(values)
    return Forest(
        prior,
        np.array(feature, dtype=np.int64).reshape(-1, inner),
        np.array(above).reshape(-1, inner),
        np.array(leaf).reshape(-1, inner + 1),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure by."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit the trees to at most ``sample_rows`` labelled documents (doc_id,
    text; doc_id, quality), drawn by a hash of their ids.  Labels that are
    held out, null or not 0 or 1 are not used."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    sample = usable.select("doc_id", F.col("quality").cast("double").alias("label")).distinct()
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = pa.array(list(text_statistics(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("label"), rows], names=["label", "statistics"])

    rows = texts.mapInArrow(describe, "label double, statistics array<double>").toArrow()
    order = np.lexsort([*np.array(rows["statistics"].to_pylist()).reshape(-1, len(FEATURES)).T])
    statistics = np.array(rows["statistics"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_forest(statistics[order], rows["label"].to_numpy()[order])


def score_documents(documents: DataFrame, forest: Forest, carried: tuple[str, ...] = ("*",)) -> DataFrame:
    """Every row of ``documents`` as ``row`` (a struct of the ``carried``
    columns), with its ``score`` from 0 to 1.  Null texts are scored as empty
    ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = forest.scores(text_statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(scores)], names=["row", "score"])

    rows = documents.select(F.struct(*carried).alias("row"), F.col("text"))
    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(score, schema)


def accepted_documents(documents: DataFrame, forest: Forest, least: float = ACCEPTED) -> DataFrame:
    """The rows of ``documents`` whose score is at least ``least``, unchanged."""
    return score_documents(documents, forest).where(F.col("score") >= least).select("row.*")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are
    not held out."""
    documents = spark.read.parquet(os.path.join(root, "documents.parquet"))
    forest = train(documents, spark.read.parquet(os.path.join(root, "labels.parquet")))
    return score_documents(documents, forest, ("doc_id",)).select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
