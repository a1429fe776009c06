"""Katz backoff scores of texts under a word trigram model.

Training texts give counts of word sequences of one to ``order`` words.  Low
counts are reduced by Good-Turing discounts; what that frees goes to the words
that were never seen after a history, in proportion to their probability after
the history without its first word, and with a weight that makes every
history's distribution sum to one.  All words unknown to training are one
outcome.  A token is scored by the longest known sequence that it ends, and by
the weights of the longer histories that do not know it.

The model lives in tables partitioned by slices of text and by buckets of
sequence hashes.  Each slice sends every bucket one sorted list of its distinct
sequences, and the bucket answers with their counts over all slices, in the
same order.  So a sequence costs a few bytes per slice that has it, however
often it occurs, and neither a frequent word nor a frequent history gathers
rows in one task.  Weights need sums over what follows a history: of all slices
that have a sequence, one is its owner and adds it to that sum.  Texts learned
from only hold known sequences, so only histories that other texts have too need
a weight.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.llm.words import SOLID, WORD_STEP, mixed, slices, words
from buzzscope.session import batches_limited, saved, shuffles_released, stored

START, END = np.uint64(1), np.uint64(2)
ORDER = 3
#: Marks of a sequence: this slice is its owner; a text not learned from has it.
OWN, MET = 1, 2
#: Counts above this are trusted and not discounted.
DISCOUNTED = 5
SLICE_BYTES = 8 << 20
#: About how many sequences a bucket is sent.
BUCKET_SIZE = 1 << 20
#: With more tokens than this, slices with their answers, and what they ask about weights,
#: are worked off in so many portions: only one of them is in a shuffle at a time.
WHOLE_SIZE = 1 << 25
PORTIONS = 4

SLICE = "slice bigint, doc_id array<bigint>, learned array<boolean>, n bigint, ends binary, words binary, places binary"
REQUEST = "slice bigint, bucket bigint, keys binary, columns array<binary>"
ANSWER = "slice bigint, bucket bigint, columns array<binary>, totals array<bigint>"
SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _packed(values: np.ndarray) -> bytes:
    """``values`` compressed with the bytes of equal significance side by side."""
    columns = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    planes = np.empty(columns.shape[::-1], dtype=np.uint8)
    for i in range(len(planes)):
        planes[i] = columns[:, i]
    return planes.size.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(memoryview(data)[8:], size, "zstd"), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    columns = np.empty(planes.shape[::-1], dtype=np.uint8)
    for i in range(len(planes)):
        columns[:, i] = planes[i]
    return columns.view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _records(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(name, kinds[kind]) for name, kind in fields]))


def _tokens(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of ``texts``, each text with an end, and where each text stops.
    Finding words takes many times the memory of the text, so a slice is read in parts."""
    tokens, lengths = [], []
    for part in slices(texts):
        found = words(part.column("text"), SOLID)
        tokens.append(np.insert(found.hashes, found.first[1:], END))
        lengths.append(np.diff(found.first) + 1)
    return np.concatenate(tokens), np.cumsum(np.concatenate(lengths))


def _sliced(rows: DataFrame) -> DataFrame:
    """The texts of ``rows`` (doc_id, learned, text) as slices of numbered words, each
    text with an end."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                tokens, ends = _tokens(part)
                distinct, places = _numbered(tokens)
                row = {
                    "slice": number,
                    "doc_id": part.column("doc_id").to_pylist(),
                    "learned": part.column("learned").to_pylist(),
                    "n": len(tokens),
                    "ends": _packed(ends),
                    "words": _packed_keys(distinct),
                    "places": _packed(places),
                }
                number += 1
                yield _records([row], SLICE)

    return rows.select("doc_id", "learned", "text").mapInArrow(encode, SLICE)


def discounts(counts_of_counts: list[int]) -> tuple[list[float], bool]:
    """Good-Turing factors for the counts 1 to ``DISCOUNTED``, from how many sequences
    occur once, twice and so on, and whether they are Good-Turing's.  Where those
    numbers are too irregular, which small or much copied corpora cause, an absolute
    discount takes their place."""
    n = [0, *counts_of_counts]
    wanted = range(1, DISCOUNTED + 1)
    if all(n[1:]):
        common = (DISCOUNTED + 1) * n[-1] / n[1]
        factors = [((c + 1) * n[c + 1] / (c * n[c]) - common) / (1 - common) if common != 1 else 0 for c in wanted]
        if all(0 < factor < 1 for factor in factors):
            return factors, True
    absolute = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    return [(c - absolute) / c for c in wanted], False


@dataclass
class Level:
    """What is known of all sequences of one length: their number in training, how many
    are distinct, the discounts of low counts, and the number of texts."""

    total: int
    distinct: int
    factors: list[float]
    good_turing: bool
    counts_of_counts: list[int]
    texts: int

    def reduced(self, n: np.ndarray) -> np.ndarray:
        return n * np.array([0.0, *self.factors, 1.0])[np.minimum(n, DISCOUNTED + 1)]

    def kept(self) -> float:
        """The sum of all reduced counts."""
        freed = [n * c * (1 - factor) for c, (n, factor) in enumerate(zip(self.counts_of_counts, self.factors, strict=False), 1)]
        return self.total - sum(freed)

    def unknown(self) -> float:
        """The probability of all unknown words together, for sequences of one word."""
        return max(1 - self.kept() / max(self.total, 1), 1 / (self.total + self.distinct + 1))


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and the place of each key among them."""
    if not len(keys):
        return keys, np.zeros(0, dtype=np.int32)
    # Sorting values is several times faster than sorting places, so each key's place
    # takes its lowest bits.  Where different keys share all others, places are sorted.
    low, high = keys.min(), keys.max()
    spread = (keys - low) << np.uint64(min(64 - int(high - low).bit_length(), 63))
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(spread & ~mask | np.arange(len(keys), dtype=np.uint64)) & mask).astype(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():
        order = np.argsort(keys)
        found = keys[order]
    fresh = np.append(True, found[1:] != found[:-1])
    places = np.empty(len(keys), dtype=np.int32)
    places[order] = np.cumsum(fresh, dtype=np.int32) - 1
    return found[fresh], places


class _Slice:
    """The tokens of one slice, with what buckets have answered about them."""

    def __init__(self, row: dict, answers: dict[str, list[dict]]):
        self.row, self.answers = row, answers
        self.ends = _unpacked(row["ends"], np.int64)
        self.starts = np.append(0, self.ends[:-1])
        self.numbered = {1: (_unpacked_keys(row["words"]), _unpacked(row["places"], np.int32))}

    def after(self, values: np.ndarray, at_start) -> np.ndarray:
        """For each token, the value of the token before it in its text."""
        values = np.roll(values, 1)
        values[self.starts] = at_start
        return values

    def sequences(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys of all sequences of ``order`` words, and for each token the
        place of the one that it ends."""
        if order not in self.numbered:
            words, places = self.numbered[1]
            found = tokens = words[places]
            for _ in range(1, order):
                found = mixed(self.after(found, START) * WORD_STEP + tokens)
            self.numbered[order] = _numbered(found)
        return self.numbered[order]

    def parts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """For each sequence of ``order`` words, the places of its history, without the
        last word, and of its rest, without the first, among the sequences one word
        shorter.  Histories count from 1; 0 is the start of a text."""
        keys, places = self.sequences(order)
        example = np.empty(len(keys), dtype=np.int32)
        example[places] = np.arange(len(places), dtype=np.int32)
        shorter = self.sequences(order - 1)[1]
        return self.after(shorter + 1, 0)[example], shorter[example]

    def answer(self, name: str, column: int, kind: type) -> np.ndarray:
        parts = sorted(self.answers[name], key=lambda part: part["bucket"])
        return np.concatenate([_unpacked(part["columns"][column], kind) for part in parts])

    def followed(self, order: int, histories: np.ndarray, levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
        """For each possible history, how often training has it, and whether its weight is
        asked for: where it is among ``histories`` and texts not learned from have it, or
        all that follows it may be too frequent for a discount."""
        n = np.append(levels[0].texts, self.answer(f"counts_{order - 1}", 0, np.int64))
        met = np.append(np.uint8(MET), self.answer(f"counts_{order - 1}", 1, np.uint8)) & MET > 0
        used = np.zeros(len(n), dtype=bool)
        used[histories] = True
        return n, used & ((n > DISCOUNTED) | ((n > 0) & met))

    def log_p(self, levels: list[Level]) -> np.ndarray:
        """For each sequence of ``len(levels)`` words, the log10 probability of its last word."""
        first = levels[0]
        scale = (1 - first.unknown()) / max(first.kept(), 1e-300)
        for order, level in enumerate(levels, 1):
            n = self.answer(f"counts_{order}", 0, np.int64)
            known = n > 0
            reduced = level.reduced(n[known])
            if order == 1:
                out = np.full(len(n), np.log10(first.unknown()))
                out[known] = np.log10(reduced * scale)
                continue
            histories, rests = self.parts(order)
            out_of, asked = self.followed(order, histories, levels)
            weights = np.zeros(len(out_of))
            if asked.any():
                out_of[asked] += self.answer(f"weights_{order}", 0, np.uint8)
                weights[asked] = self.answer(f"weights_{order}", 1, np.float64)
            out = out[rests] + weights[histories]
            out[known] = np.log10(reduced / np.maximum(out_of[histories[known]], 1))
        return out


@contextmanager
def _apart(tables: DataFrame | list[DataFrame], key: str, name: str) -> Iterator[DataFrame]:
    """``tables`` stored as one, with the ``portion`` of each row by its ``key``."""
    portion = F.pmod(F.xxhash64(key), F.lit(PORTIONS)).alias("portion")
    tables = [tables] if isinstance(tables, DataFrame) else tables
    with stored([table.select("*", portion) for table in tables], name, by=["portion"]) as rows:
        yield rows


def _portions(table: DataFrame, n: int) -> list[DataFrame]:
    """A stored ``table`` whole, or in its portions to be worked off one after another."""
    parts = [table] if n == 1 else [table.where(F.col("portion") == i) for i in range(n)]
    return [part.drop("portion") for part in parts]


def _each(slices: DataFrame, answers: dict[str, DataFrame], make: Callable[[_Slice], Iterator[dict]], schema: str) -> DataFrame:
    """The rows that ``make`` finds for each slice with the ``answers`` about it.  Without
    answers, slices are read where they are; else all meet in one shuffle."""
    names = list(answers)

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _records([*make(_Slice(batch.slice(i, 1).to_pylist()[0], {}))], schema)

    def together(table: pa.Table) -> pa.Table:
        found = {name: [] for name in [None, *names]}
        for row in table.to_pylist():
            found[row["name"]].append(row)
        (row,) = found.pop(None)
        return pa.Table.from_batches([_records([*make(_Slice(row, found))], schema)])

    if not answers:
        return slices.mapInArrow(alone, schema)
    rows = slices.withColumn("name", F.lit(None).cast("string"))
    for name, answer in answers.items():
        named = answer.select("slice", "bucket", "columns", F.lit(name).alias("name"))
        rows = rows.unionByName(named, allowMissingColumns=True)
    return rows.groupBy("slice").applyInArrow(together, schema)


def _requests(part: _Slice, keys: np.ndarray, columns: list[np.ndarray], bits: int) -> Iterator[dict]:
    """One row for each bucket that has some of the sorted ``keys``."""
    buckets = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    for a, b in zip(edges, np.append(edges[1:], len(keys)), strict=True):
        packed = [_packed(column[a:b]) for column in columns]
        yield {"slice": part.row["slice"], "bucket": int(buckets[a]), "keys": _packed_keys(keys[a:b]), "columns": packed}


def _received(table: pa.Table, kinds: list[type]) -> tuple[list[dict], np.ndarray, np.ndarray, list[np.ndarray]]:
    """A bucket's requests by slice, where each begins, the number of each key's
    sequence, and the columns sent."""
    rows = sorted(table.to_pylist(), key=lambda row: row["slice"])
    lists = [_unpacked_keys(row["keys"]) for row in rows]
    places = _numbered(np.concatenate(lists))[1]
    columns = [np.concatenate([_unpacked(row["columns"][i], kind) for row in rows]) for i, kind in enumerate(kinds)]
    return rows, np.cumsum([0, *map(len, lists)]), places, columns


def _answers(rows: list[dict], edges: np.ndarray, columns: list[np.ndarray], totals: list[int]) -> pa.Table:
    found = [
        {
            "slice": row["slice"],
            "bucket": row["bucket"],
            "columns": [_packed(column[a:b]) for column in columns],
            "totals": totals if a == 0 else None,
        }
        for row, a, b in zip(rows, edges[:-1], edges[1:], strict=True)
    ]
    return pa.Table.from_batches([_records(found, ANSWER)])


def _count_requests(order: int, bits: int) -> Callable[[_Slice], Iterator[dict]]:
    def make(part: _Slice) -> Iterator[dict]:
        keys, at = part.sequences(order)
        training = np.repeat(np.array(part.row["learned"], dtype=bool), part.ends - part.starts)
        learned = np.bincount(at[training], minlength=len(keys)).astype(np.int32)
        met = np.zeros(len(keys), dtype=np.uint8)
        met[at[~training]] = MET
        yield from _requests(part, keys, [learned, met], bits)

    return make


def _counts(table: pa.Table) -> pa.Table:
    """Each sequence's count over all slices, and its marks."""
    rows, edges, places, (learned, met) = _received(table, [np.int32, np.uint8])
    n = np.bincount(places, weights=learned).astype(np.int64)
    marks = np.where(np.bincount(places, weights=met) > 0, MET, 0).astype(np.uint8)[places]
    having = np.flatnonzero(learned)
    owner = np.zeros(len(n), dtype=np.int64)
    owner[places[having]] = having
    marks[owner[n > 0]] |= OWN
    low = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    return _answers(rows, edges, [n[places], marks], [int(n.sum()), int((n > 0).sum()), *low.tolist()])


def _weight_requests(order: int, levels: list[Level], bits: int) -> Callable[[_Slice], Iterator[dict]]:
    def make(part: _Slice) -> Iterator[dict]:
        histories, rests = part.parts(order)
        n, asked = part.followed(order, histories, levels)
        if not asked.any():
            return
        own = (part.answer(f"counts_{order}", 1, np.uint8) & OWN > 0) & asked[histories]
        keys = np.append(START, part.sequences(order - 1)[0])[asked]
        of = (np.cumsum(asked) - 1)[histories[own]]
        reduced = levels[-1].reduced(part.answer(f"counts_{order}", 0, np.int64)[own])
        covered = 10 ** part.log_p(levels[:-1])[rests[own]]
        sums = [np.bincount(of, weights=column, minlength=len(keys)) for column in (reduced, covered)]
        yield from _requests(part, keys, [n[asked], *sums], bits)

    return make


def _weights(table: pa.Table) -> pa.Table:
    """What is added to each history's count before its reduced counts are divided by it,
    and the log10 weight of what it never saw."""
    rows, edges, places, (followed, *sums) = _received(table, [np.int64, np.float64, np.float64])
    reduced, covered = (np.bincount(places, weights=column)[places] for column in sums)
    # A history whose counts are all above the discounted ones would leave nothing for new words.
    added = (reduced >= followed).astype(np.uint8)
    return _answers(rows, edges, [added, np.log10((1 - reduced / (followed + added)) / (1 - covered))], [])


def _scores(levels: list[Level]) -> Callable[[_Slice], Iterator[dict]]:
    total, distinct = levels[0].total, levels[0].distinct

    def make(part: _Slice) -> Iterator[dict]:
        n = part.answer("counts_1", 0, np.int64)
        base = np.log10((n + 1) / (total + distinct + 1))
        found = [((n > 0).astype(np.int64), 1), (base, 1), (part.log_p(levels), len(levels))]
        sums = [np.add.reduceat(column[part.sequences(order)[1]], part.starts).tolist() for column, order in found]
        lengths = (part.ends - part.starts).tolist()
        names = [field.split()[0] for field in SCORES.split(", ")]
        for doc_id, learned, length, n_known, *scores in zip(part.row["doc_id"], part.row["learned"], lengths, *sums, strict=True):
            yield dict(zip(names, (doc_id, not learned, length, n_known, total, *scores), strict=True))

    return make


def score(rows: DataFrame, order: int = ORDER) -> tuple[DataFrame, list[Level]]:
    """Learn from the ``rows`` (doc_id, learned, text) that are marked as learned and
    score all of them.  Returns the scores and what was found for each length of
    sequences."""
    spark = rows.sparkSession
    with shuffles_released(spark), batches_limited(spark, SLICE_BYTES), ExitStack() as tables:
        slices = tables.enter_context(_apart(_sliced(rows), "slice", "katz-slices"))
        learned = F.size(F.filter("learned", lambda one: one))
        tokens, texts = (n or 0 for n in slices.agg(F.sum("n"), F.sum(learned)).first())
        bits = max(1, (tokens // BUCKET_SIZE).bit_length())
        portions = PORTIONS if tokens > WHOLE_SIZE else 1
        known: dict[str, DataFrame] = {}
        levels: list[Level] = []

        def each(make: Callable[[_Slice], Iterator[dict]], schema: str, names: list[str]) -> list[DataFrame]:
            parts = zip(*[_portions(table, portions) for table in (slices, *map(known.get, names))], strict=True)
            return [_each(part, dict(zip(names, found, strict=True)), make, schema) for part, *found in parts]

        def ask(name: str, requests: list[DataFrame], answer: Callable[[pa.Table], pa.Table]) -> list[int]:
            found = [part.groupBy("bucket").applyInArrow(answer, ANSWER) for part in requests]
            known[name] = tables.enter_context(_apart(found, "slice", name.replace("_", "-")))
            totals = known[name].select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
            return [row["n"] for row in sorted(totals, key=lambda row: row["pos"])]

        for k in range(1, order + 1):
            counted = _each(slices, {}, _count_requests(k, bits), REQUEST)
            total, distinct, *low = ask(f"counts_{k}", [counted], _counts) or [0] * (DISCOUNTED + 3)
            levels.append(Level(total, distinct, *discounts(low), low, texts))
        for k in range(2, order + 1):
            needed = [f"counts_{i}" for i in range(1, k + 1)] + [f"weights_{i}" for i in range(2, k)]
            requests = each(_weight_requests(k, levels[:k], bits), REQUEST, needed)
            with _apart(requests, "bucket", "katz-requests") as sent:
                ask(f"weights_{k}", _portions(sent, portions), _weights)
        scores = saved(each(_scores(levels), SCORES, list(known)), "katz-scores")
    return scores, levels


def score_documents(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """Train on the documents that are not held out and score every row of
    ``documents`` (doc_id, text; further columns are ignored).

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by
    word counts plus one alone), score, the log10 probability of the text, and
    good_turing: whether the discounts of all lengths are Good-Turing's.
    Null and wordless texts have the end as their only token.  Rows without
    doc_id belong to training."""
    text = F.coalesce("text", F.lit(""))
    scores, levels = score(documents.select("doc_id", (~held_out(F.col("doc_id"))).alias("learned"), text.alias("text")), order)
    return scores.withColumn("good_turing", F.lit(all(level.good_turing for level in levels)))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under a model of those that are not held out."""
    return score_documents(spark.read.parquet(os.path.join(root, "documents.parquet")))
