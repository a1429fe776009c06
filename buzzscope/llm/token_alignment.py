"""Aligning the tokens that two vocabularies make of the same texts.

Both token sequences cover the same bytes.  Where a token of each ends at the
same byte, the text can be cut.  The cuts are found by divide and conquer: look
for a common end near the middle by bisection, then go on with both halves; an
interval without such an end is one group of tokens that belong together.  The
halves of all intervals are searched in one step, over many texts at a time,
since the end of a text is a common end as well.

How often two tokens are linked is counted over all documents.  The stored links
of the texts then meet the counts in blocks of bounded size.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.llm.words import distinct, slices
from buzzscope.session import saved

#: How the first vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Counted links that are sent to the executors at once, 13 bytes each.
BLOCK_LINKS = 4_000_000
#: Links that a task looks at together.
PART_LINKS = 1_000_000
#: A link is one 31-bit number: the first token's id (16 bits), then the second's (15).
SECOND_BITS = 15


def _common_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval a[low:high] the place of an end that ``b`` has too, the
    next one after the middle or else the last one before it; -1 if none."""
    found = np.full(len(low), -1)
    middle = (low + high) // 2
    for side in ("left", "right"):
        step = int(side == "right")
        open_ = np.flatnonzero(found < 0)
        at = middle[open_] - step
        while len(open_):
            inside = (at >= low[open_]) & (at < high[open_])
            open_, at = open_[inside], at[inside]
            # The two sequences jump to each other's next end, away from the middle.
            other = np.searchsorted(b, a[at], side) - step
            inside = other >= 0
            open_, at, ends = open_[inside], at[inside], b[other[inside]]
            same = ends == a[at]
            found[open_[same]] = at[same]
            open_, at = open_[~same], np.searchsorted(a, ends[~same], side) - step
    return found


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in ``a`` of all ends that ``b`` has too.  Both ascend and have
    the same last end."""
    cuts = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while len(low):
        at = _common_ends(a, b, low, high)
        low, high, at = low[at >= 0], high[at >= 0], at[at >= 0]
        cuts.append(at)
        low, high = np.append(low, at + 1), np.append(at, high)
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(cuts))


class Tokenizers:
    """The two vocabularies, given by the contents of their files."""

    def __init__(self, ranks: bytes, model: bytes):
        self.files = ranks, model
        tokens = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("alignment", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.first_lengths = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        self.first_lengths[list(tokens.values())] = [len(token) for token in tokens]
        self.second_lengths = np.array([len(piece) for piece in self.pieces])
        if len(self.first_lengths) > 1 << 16 or len(self.pieces) > 1 << SECOND_BITS:
            raise ValueError("the vocabularies are too large for one number a link")
        numbers = range(max(len(self.first_lengths), len(self.pieces)))
        self.written = {mark: np.array([f"{i}{mark}" for i in numbers], dtype=object) for mark in ",|;"}

    def __reduce__(self):
        return Tokenizers, self.files

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Both token lists of every text, empty where the second vocabulary does
        not give the bytes of a space and the text back."""
        texts = [text or "" for text in texts]
        second = [
            ids if b"".join([self.pieces[i] for i in ids]) == f" {text}".encode() else []
            for text, ids in zip(texts, self.second.encode(texts, num_threads=1), strict=True)
        ]
        return [self.first.encode_ordinary(f" {t}") if ids else [] for t, ids in zip(texts, second, strict=True)], second

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Per text n_a, n_b, n_groups, links and groups_sha256."""
        first, second = self.encode(texts)
        n_a, n_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (first, second))
        edges_a, edges_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
        if not edges_a[-1]:
            none = np.zeros(len(texts), dtype=np.int64)
            return {"n_a": none, "n_b": none, "n_groups": none, "links": [none[:0]] * len(texts), "groups_sha256": [""] * len(texts)}
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (first, second))
        ends_a, ends_b = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        last_a = shared_cuts(ends_a, ends_b)
        last_b = np.searchsorted(ends_b, ends_a[last_a])

        # Every stretch between two ends of either side lies in one token of each.
        stretches = np.sort(np.append(ends_a, np.delete(ends_b, last_b)), kind="stable")
        links = a[np.searchsorted(ends_a, stretches)] << SECOND_BITS | b[np.searchsorted(ends_b, stretches)]
        text_ends = np.append(0, ends_a)[edges_a]
        links = np.split(links.astype(np.int32), np.searchsorted(stretches, text_ends[1:-1], "right"))

        # In the written form the first side's tokens of a group stand before the second's.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        written = np.empty(len(a) + len(b), dtype=object)
        at_a = np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
        at_b = np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)
        written[at_a], written[at_b] = self.written[","][a], self.written[","][b]
        written[at_a[last_a]], written[at_b[last_b]] = self.written["|"][a[last_a]], self.written[";"][b[last_b]]
        edges = edges_a + edges_b
        groups = ("".join(written[i:j].tolist())[:-1] for i, j in zip(edges[:-1], edges[1:], strict=True))
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(np.searchsorted(last_a, edges_a)),
            "links": links,
            "groups_sha256": [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups],
        }


def load_tokenizers(folder: str | None = None) -> Tokenizers:
    """The vocabularies byte_bpe_50k and piece_bpe_32k of ``folder``, by default
    the folder that the environment variable TOKENIZER_DIR names."""
    contents = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return Tokenizers(*contents)


def _aligned_texts(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """row (a number of its own for every row), doc_id and what ``align`` returns."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "links", "groups_sha256"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                found = shared.value.align(part.column("text").to_pylist())
                edges = np.append(0, np.cumsum([len(x) for x in found["links"]])).astype(np.int32)
                found["links"] = pa.ListArray.from_arrays(edges, np.concatenate(found["links"]).astype(np.int32))
                rows = np.arange(row, row + part.num_rows)
                row += part.num_rows
                columns = [pa.array(found[name]) for name in names[2:]]
                yield pa.RecordBatch.from_arrays([pa.array(rows), part.column("doc_id").cast(pa.int64()), *columns], names)

    longs = ", ".join(f"{name} bigint" for name in names[:5])
    return documents.select("doc_id", "text").mapInArrow(align, f"{longs}, links array<int>, groups_sha256 string")


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, edges, links) of parts of the batches: row i has the links from
    ``edges[i]`` to ``edges[i + 1]``."""
    for batch in batches:
        edges = batch.column("links").offsets.to_numpy()
        begin = 0
        while begin < batch.num_rows:
            stop = int(np.searchsorted(edges, edges[begin] + PART_LINKS, side="right")) - 1
            stop = min(max(stop, begin + 1), batch.num_rows)
            part = batch.slice(begin, stop - begin)
            found = edges[begin : stop + 1] - edges[begin]
            yield part.column("row").to_numpy(), found, part.column("links").flatten().to_numpy()
            begin = stop


def _link_counts(aligned: DataFrame) -> DataFrame:
    """link, n (rows that hold it) and best (whether no other link of its first
    token has more)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, edges, links in _links(batches):
            held = distinct(np.repeat(np.arange(len(edges) - 1), np.diff(edges)) << 32 | links) & 0xFFFFFFFF
            found = distinct(held)
            n = np.diff(np.searchsorted(np.sort(held), found), append=len(held))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n, pa.int64())], ["link", "n"])

    counts = aligned.select("row", "links").mapInArrow(count, "link int, n bigint")
    counts = saved(counts.groupBy("link").agg(F.sum("n").alias("n")), "token-links")
    token = F.shiftright("link", SECOND_BITS)
    most = counts.groupBy(token.alias("token")).agg(F.max("n").alias("most"))
    return counts.join(most, token == F.col("token")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def aligned_tokens(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Per row of ``documents`` (doc_id, text; further columns are ignored):
    doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens whose bytes
    overlap), n_best (links that as many documents hold as any other link of their
    first token), count_sum (documents that hold a link, summed over the links)
    and groups_sha256.

    The first vocabulary reads the text after a space, the second adds that space
    itself.  Names of special tokens are ordinary text.  Texts that are null,
    empty or not given back by the tokens have no tokens: all numbers are 0 and
    groups_sha256 is ''.  Repeated rows count as separate documents, and each has
    its row in the result."""
    aligned = saved(_aligned_texts(documents, tokenizers), "aligned-texts")
    counts = saved(_link_counts(aligned), "link-counts")
    blocks = max(1, -(-counts.count() // BLOCK_LINKS))

    def measured(block: int) -> DataFrame:
        """row, n_best and count_sum over the links of one block."""
        table = counts.where(F.pmod(F.xxhash64("link"), F.lit(blocks)) == block).toArrow().sort_by("link")
        table = [table.column(name).to_numpy() for name in ("link", "n", "best")]
        table = documents.sparkSession.sparkContext.broadcast(table)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, n, best = table.value
            for rows, edges, links in _links(batches):
                at = np.minimum(np.searchsorted(known, links), len(known) - 1)
                met = known[at] == links if len(known) else np.zeros(len(links), dtype=bool)
                sums = [np.diff(np.append(0, np.cumsum(np.where(met, x[at], 0)))[edges]) for x in (best, n)]
                columns = [pa.array(x, pa.int64()) for x in (rows, *sums)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_best", "count_sum"])

        return aligned.select("row", "links").mapInArrow(measure, "row bigint, n_best bigint, count_sum bigint")

    sums = measured(0)
    for block in range(1, blocks):
        sums = sums.union(measured(block))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = aligned.withColumn("n_links", F.size("links").cast("bigint")).drop("links").join(sums, "row")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Token alignments of all documents."""
    return aligned_tokens(spark.read.parquet(os.path.join(root, "documents.parquet")), load_tokenizers())
