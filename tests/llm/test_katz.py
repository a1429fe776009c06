"""Backoff scores against a plain version that keeps every count in dictionaries."""

from __future__ import annotations

import math
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from buzzscope.llm import katz
from buzzscope.llm.words import SOLID, words

SCHEMA = "doc_id bigint, text string"


def split(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [*words, "</s>"]


def in_training(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2


class PlainModel:
    """Probabilities straight from the definition."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = [Counter() for _ in range(order)]
        for text in texts:
            tokens = split(text)
            for i, _ in enumerate(tokens):
                for k in range(order):
                    self.counts[k][self.sequence(tokens, i, k)] += 1
        self.factors = []
        for counts in self.counts:
            of_counts = Counter(counts.values())
            self.factors.append(katz.discounts([of_counts[c] for c in range(1, 7)])[0])
        self.words = [word for (word,) in self.counts[0]]
        self.total = sum(self.counts[0].values())
        kept = sum(self.reduced(0, (word,)) for word in self.words)
        self.unknown = max(1 - kept / self.total, 1 / (self.total + len(self.words) + 1))
        self.scale = (1 - self.unknown) / kept
        self.followers = [defaultdict(list) for _ in range(order)]
        for k, counts in enumerate(self.counts):
            for sequence in counts:
                self.followers[k][sequence[:-1]].append(sequence[-1])
        self.known = {}

    @staticmethod
    def sequence(tokens, i, k):
        """The token and the k words before it; starts stand before the first word."""
        return tuple((["<s>"] * k + tokens)[i : i + k + 1])

    def reduced(self, k, sequence):
        n = self.counts[k][sequence]
        return n * self.factors[k][n - 1] if 0 < n <= 5 else n

    def weights(self, k, history):
        if (k, history) not in self.known:
            seen = self.followers[k][history]
            n = sum(self.counts[k][(*history, word)] for word in seen)
            reduced = sum(self.reduced(k, (*history, word)) for word in seen)
            out_of = n + (reduced >= n)
            covered = sum(self.p((*history[1:], word)) for word in seen)
            self.known[k, history] = out_of, (1 - reduced / out_of) / (1 - covered)
        return self.known[k, history]

    def p(self, sequence):
        k = len(sequence) - 1
        if k == 0:
            return self.reduced(0, sequence) * self.scale if sequence in self.counts[0] else self.unknown
        history = sequence[:-1]
        if not self.followers[k].get(history):
            return self.p(sequence[1:])
        out_of, weight = self.weights(k, history)
        return self.reduced(k, sequence) / out_of if sequence in self.counts[k] else weight * self.p(sequence[1:])


# Made up for the test: short nonsense texts with repeated, rare, unknown and no words.
TEXTS = [
    *["the cat sat on the mat", "the cat sat on the hat", "The dog sat", "a dog and the cat and a mat", "", None, " \t "] * 3,
    "cat the unheard-of cat",
    "on the mat the cat sat on a dog",
    *[f"word{i % 11} follows word{i % 7} and word{i % 5}" for i in range(60)],
]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, order):
    rows = [(i if i != 4 else None, text) for i, text in enumerate(TEXTS)]
    model = PlainModel([text for doc_id, text in rows if in_training(doc_id)], order)
    found = katz.score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), order).collect()
    assert len(found) == len(rows)
    scores = {row.doc_id: row for row in found}
    for doc_id, text in rows:
        tokens, row = split(text), scores[doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (not in_training(doc_id), len(tokens), model.total)
        assert row.n_known == sum((t,) in model.counts[0] for t in tokens)
        base = [math.log10((model.counts[0][(t,)] + 1) / (model.total + len(model.words) + 1)) for t in tokens]
        assert row.base_score == pytest.approx(sum(base))
        assert row.score == pytest.approx(sum(math.log10(model.p(model.sequence(tokens, i, order - 1))) for i in range(len(tokens))))
    for k in range(order):
        for history in list(model.followers[k]):
            total = sum(model.p((*history, word)) for word in [*model.words, "never seen"])
            assert total == pytest.approx(1, abs=1e-9)


def test_no_documents_and_nothing_to_learn_from(spark):
    assert katz.score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    held_out = next(i for i in range(100) if not in_training(i))
    (row,) = katz.score_documents(spark.createDataFrame([(held_out, "a b")], SCHEMA)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.score == pytest.approx(0)


def test_portions_change_no_score(spark, monkeypatch):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), SCHEMA).repartition(6)
    monkeypatch.setattr(katz, "SLICE_BYTES", 200)
    whole = {row.doc_id: row for row in katz.score_documents(rows).collect()}
    monkeypatch.setattr(katz, "WHOLE_SIZE", 0)
    written = []
    monkeypatch.setattr(katz, "_portions", lambda table, n, found=katz._portions: written.append(n) or found(table, n))
    found = katz.score_documents(rows).collect()
    assert set(written) == {katz.PORTIONS} and len(found) == len(whole) == len(TEXTS)
    for row in found:
        assert row.score == pytest.approx(whole[row.doc_id].score)
        assert row[:5] == whole[row.doc_id][:5]


def test_reading_a_slice_takes_little_memory():
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(f"word{i % 97}" for i in range(n % 300)) for n in range(8000)]})
    found = words(texts.column("text"), SOLID)
    tracemalloc.start()
    tokens, ends = katz._tokens(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * texts.nbytes
    assert np.array_equal(tokens[tokens != katz.END], found.hashes)
    assert np.array_equal(ends, found.first[1:] + np.arange(1, len(texts) + 1)) and (tokens[ends - 1] == katz.END).all()


def test_only_weights_and_scores_shuffle_the_texts(spark, monkeypatch):
    shuffles = []

    def apart(tables, key, name, stored=katz._apart):
        frames = tables if isinstance(tables, list) else [tables]
        plans = [frame._jdf.queryExecution().executedPlan().toString() for frame in frames]
        shuffles.append((name, sum(plan.count("Exchange hashpartitioning(slice") for plan in plans)))
        return stored(tables, key, name)

    monkeypatch.setattr(katz, "_apart", apart)
    assert katz.score_documents(spark.createDataFrame(list(enumerate(TEXTS)), SCHEMA)).count() == len(TEXTS)
    assert {name for name, n in shuffles if n} == {"katz-requests"}
    assert [n for _, n in shuffles if n] == [1, 1]


def test_keys_that_share_their_high_bits_are_numbered_apart():
    keys = np.array([1 << 63, 7, 5, 7, 6, 5, 0], dtype=np.uint64)
    distinct, places = katz._numbered(keys)
    assert distinct.tolist() == [0, 5, 6, 7, 1 << 63]
    assert distinct[places].tolist() == keys.tolist()
