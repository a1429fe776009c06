"""The conversation trie against a plain version that rebuilds every text."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from buzzscope.llm.conversation_trie import prefix_trie
from tests.conftest import data_root

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, parent_conv_id string"


def plain_trie(rows) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    turns = {conv: [(role, text) for _, role, text in sorted(own)] for conv, own in turns.items()}
    nodes, children = defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        head = zlib.crc32(str(conv).encode()) % 6
        whole = turns.get(conv - conv % 100, [])[:head] + own[head:]
        for depth in range(len(whole) + 1):
            nodes[tuple(whole[:depth])].append((conv, depth == len(whole)))
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    out, below = [], {}
    for node in sorted(nodes, key=len, reverse=True):
        members, kids = nodes[node], children[node]
        leaves = sum(below[kid][0] for kid in kids) or 1
        saved = sum(below[kid][1] for kid in kids) + ((len(members) - 1) * len(node[-1][1]) if node else 0)
        below[node] = leaves, saved
        ends = ",".join(str(conv) for conv in sorted(conv for conv, ends in members if ends))
        parent = min(conv for conv, _ in nodes[node[:-1]]) if node else None
        smallest = min(conv for conv, _ in members)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((smallest, len(node), parent, len(members), len(kids), leaves, saved, digest))
    return sorted(out, key=repr)


def found(frame) -> list[tuple]:
    return sorted((tuple(row) for row in frame.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_conversations(spark, folder):
    stored = spark.read.parquet(os.path.join(data_root(), folder, "conversations.parquet"))
    rows = [tuple(row) for row in stored.select("conv_id", "turn", "role", "text").collect()]
    assert found(prefix_trie(stored)) == plain_trie(rows)


def test_long_conversation_over_many_tasks(spark):
    """Made-up turns: one conversation holds most rows, others are copies,
    shorter than their head, without a base, or null."""
    rows = [(100, i, "user", f"turn {i % 7}") for i in range(500)]
    rows += [(101, i, "user", f"turn {i % 7}") for i in range(9)]
    rows += [(i, 0, "user", "hello") for i in range(300, 420)]
    rows += [(7, None, None, None), (207, 1, "user", "alone"), (None, 1, "user", "no id")]
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        conversations = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
        assert found(prefix_trie(conversations)) == plain_trie(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)


def test_no_conversations(spark):
    assert found(prefix_trie(spark.createDataFrame([], SCHEMA))) == []
