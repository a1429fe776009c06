"""Token alignment against a plain version that tokenizes whole texts and
compares all ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from buzzscope.llm import token_alignment
from buzzscope.llm.token_alignment import aligned_tokens, load_tokenizers, shared_cuts
from tests.conftest import data_root

SCHEMA = "doc_id bigint, text string, n_a int, link string"


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    model = os.path.join(folder, "piece_bpe_32k.model")
    return first, sentencepiece.SentencePieceProcessor(model_file=model)


def byte_values() -> dict[str, int]:
    """The characters that stand for bytes in the first vocabulary: printable
    ones for themselves, the others in order from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_alignment(rows, vocabularies) -> list[tuple]:
    first, second = vocabularies
    values = byte_values()
    parsed, holding = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, second.id_to_piece(i)) for i in b)
        ]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {f" {text}".encode()}:
            parsed.append((doc_id, [], [], [], []))
            continue
        spans = []
        for pieces in (bytes_a, bytes_b):
            at = [0]
            for piece in pieces:
                at.append(at[-1] + len(piece))
            spans.append(list(zip(at[:-1], at[1:], strict=True)))
        cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        texts, links, i, j = [], [], 0, 0
        for cut in cuts:
            sides = [[], []]
            while i < len(a) and spans[0][i][1] <= cut:
                sides[0].append(i)
                i += 1
            while j < len(b) and spans[1][j][1] <= cut:
                sides[1].append(j)
                j += 1
            texts.append("|".join(",".join(str(ids[k]) for k in side) for ids, side in zip((a, b), sides, strict=True)))
            for x in sides[0]:
                for y in sides[1]:
                    if max(spans[0][x][0], spans[1][y][0]) < min(spans[0][x][1], spans[1][y][1]):
                        links.append((a[x], b[y]))
        holding.update(set(links))
        parsed.append((doc_id, a, b, texts, links))
    most = Counter()
    for (token, _), n in holding.items():
        most[token] = max(most[token], n)
    return sorted(
        (
            (doc_id, len(a), len(b), len(texts), len(links))
            + (sum(holding[link] == most[link[0]] for link in links), sum(holding[link] for link in links))
            + (hashlib.sha256(";".join(texts).encode()).hexdigest() if texts else "",)
            for doc_id, a, b, texts, links in parsed
        ),
        key=repr,
    )


def found(frame) -> list[tuple]:
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def odd_texts() -> list[tuple]:
    """Made-up texts with white space, scripts, special token names and
    characters that the second vocabulary does not give back."""
    texts = [
        None, "", " ", "a", "  two  spaces ", "tab\there\nand there", "no\xa0break 　 wide", "naïve é ﬁ 日本語 текст",
        "<s> </s> <unk> <|endoftext|> <0x41>", "low line ▁ here", "emoji 👩‍👩‍👧 ½ it's 'll \x00 \x1f x", "x" * 3000, "ab1-" * 500,
        "one two three", "one two three", "one  two", "́ mark first", " led by space", "trailing ", "1234567 12,5 a.b",
    ]
    return [*enumerate(texts), (0, "again"), (3, "a"), (None, "a b")]


@pytest.mark.parametrize("block_links", [token_alignment.BLOCK_LINKS, 40])
def test_odd_texts(spark, vocabularies, monkeypatch, block_links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    rows = odd_texts()
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    assert found(aligned_tokens(documents, load_tokenizers())) == plain_alignment(rows, vocabularies)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, vocabularies, folder):
    root = os.path.join(data_root(), folder)
    rows = [tuple(row) for row in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert found(token_alignment.document_alignments(spark, root)) == plain_alignment(rows, vocabularies)


def test_no_documents(spark):
    assert found(aligned_tokens(spark.createDataFrame([], SCHEMA), load_tokenizers())) == []


def test_cuts_are_all_common_ends():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 40, 3000):
        for share in (0.05, 0.5, 1):
            a, b = (np.append(np.flatnonzero(rng.random(n) < share), n) for _ in range(2))
            assert a[shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()
