"""Packing documents into fixed-length token sequences along a Hilbert curve.

A document becomes a vector: every token id has a fixed random direction in a
few dimensions, and the document is their scaled sum.  The vectors are placed
on a Hilbert curve, which keeps near points near each other, and the documents
are range-sorted by their place on it.  Each range is then one stream of
tokens, cut every 2048: neighbours along the curve share sequences, and only
the last sequence of a range is padded.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzscope.llm.words import slices
from buzzscope.session import saved

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
DIMENSIONS = 4
DIMENSION_BITS = 15
#: Tokens of one range; the padding at its end is at most 2047 of them.
RANGE_TOKENS = 4_000_000
CACHED_WORDS = 400_000

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space with other white space beside it, where pieces may join differently.
BESIDE_SPACE = re.compile(r"\s | \s")


class Tokenizer:
    """Token ids of a byte-level BPE vocabulary with at most 65,536 entries,
    as little-endian 16-bit numbers.

    A space between other characters always begins a new piece, so texts are
    encoded piece by piece and repeated pieces are looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return Tokenizer, (self.ranks,)

    def _encoded(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u2").tobytes()

    def ids(self, text: str) -> bytes:
        if BESIDE_SPACE.search(text):
            return self._encoded(text)
        first, *rest = text.split(" ")
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        out = [self._encoded(first)]
        for piece in rest:
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self._encoded(" " + piece)
            out.append(ids)
        return b"".join(out)


def load_tokenizer(folder: str | None = None) -> Tokenizer:
    """The vocabulary byte_bpe_50k of ``folder``, by default the folder that
    the environment variable TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return Tokenizer({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below
    2**bits, one row each."""
    axes = points.astype(np.int64).T.copy()
    n = len(axes)
    for level in range(bits - 1, 0, -1):
        mask = (1 << level) - 1
        for axis in axes:
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & mask)
            axes[0] ^= np.where(high, mask, swap)
            if axis is not axes[0]:
                axis ^= swap
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flip
    place = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis >> level) & 1
    return place


def curve_places(ids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Hilbert places of documents given as one run of token ids."""
    directions = np.random.default_rng(5).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
    lengths = np.maximum(np.diff(edges), 1)
    points = np.empty((len(lengths), DIMENSIONS), dtype=np.int64)
    for axis in range(DIMENSIONS):
        sums = np.add.reduceat(directions[:, axis][ids].astype(np.float64), edges[:-1])
        share = (np.tanh(sums / np.sqrt(lengths) / 4) + 1) / 2
        points[:, axis] = np.minimum(share * (1 << DIMENSION_BITS), (1 << DIMENSION_BITS) - 1)
    return hilbert_index(points, DIMENSION_BITS)


def tokenized(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """doc_id, place, n_tokens and ids (little-endian 16-bit) of every row;
    each text ends with the end token, and a null text has only that."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([END_TOKEN], dtype="<u2").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = [shared.value.ids(text or "") + end for text in part.column("text").to_pylist()]
                lengths = np.array([len(x) // 2 for x in ids])
                places = curve_places(np.frombuffer(b"".join(ids), dtype="<u2"), np.append(0, np.cumsum(lengths)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(places), pa.array(lengths), pa.array(ids)],
                    names=["doc_id", "place", "n_tokens", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, place bigint, n_tokens bigint, ids binary"
    )


def pack(documents: DataFrame, tokenizer: Tokenizer, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents (doc_id, text; further columns are ignored) packed
    into sequences: doc_id, start, length, doc_tokens, sequence_id, offset and
    ids (the piece's token ids, little-endian 16-bit).

    Every token stands in exactly one piece.  A piece begins at ``start`` in
    its document and at ``offset`` in its sequence; a sequence's pieces follow
    each other without a gap from 0.  Null and empty texts are one end token.
    Rows without doc_id and repeated rows are packed like any other."""
    tokens = saved(tokenized(documents, tokenizer), "tokens")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    ranges = max(1, round(total / RANGE_TOKENS))
    ordered = tokens.repartitionByRange(ranges, "place", "doc_id").sortWithinPartitions("place", "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            pieces: list[tuple] = []
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                start, n = 0, len(data) // 2
                while start < n:
                    length = min(n - start, sequence_tokens - filled)
                    piece = data[2 * start : 2 * (start + length)]
                    pieces.append((doc_id, start, length, n, sequence, filled, piece))
                    start, filled = start + length, filled + length
                    if filled == sequence_tokens:
                        sequence, filled = sequence + 1, 0
            columns = [pa.array(column, pa.int64()) for column in list(zip(*pieces, strict=True))[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([p[-1] for p in pieces], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return ordered.mapInArrow(cut, schema)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with ids_crc32, the CRC-32 of their ids as little-endian 32-bit
    numbers, in place of the ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(x.as_buffer(), dtype="<u2").astype("<u4")) for x in batch.column("ids")]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=[*names, "ids_crc32"])

    names = [c for c in pieces.columns if c != "ids"]
    schema = pieces.select(*names, F.lit(0).cast("bigint").alias("ids_crc32")).schema
    return pieces.mapInArrow(check, schema)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with checksums of
    their pieces."""
    documents = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return with_checksums(pack(documents, load_tokenizer()))
