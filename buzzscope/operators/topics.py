"""Topics of a collection: hashtags that are used together more often than
chance, with the words of the records that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzscope.functions.text import word_tokens
from buzzscope.operators.graphs import connected_components
from buzzscope.session import saved


def hashtag_topics(records: DataFrame, min_pairs: int = 3, top_words: int = 10) -> DataFrame:
    """Topics among distinct ``records`` (collection, hashtags, text, ...).

    Every case-folded hashtag is linked with the one it is most associated
    with: the pair's records beyond those expected by chance, relative to their
    spread.  Pairs in fewer than ``min_pairs`` records, or no more than chance
    gives, do not count, so a tag that stands in all records joins nothing.
    Linked hashtags form a topic, named by its least hashtag.

    Returns (collection, topic, kind, term, n, rank): kind is 'hashtag', or
    'word' for the ``top_words`` words in most use in the topic's records,
    each record counted once for a topic."""
    tags = F.filter(F.transform("hashtags", lambda h: F.lower(h)), lambda h: h.isNotNull())
    tagged = records.select(
        "collection", F.array_sort(F.array_distinct(tags)).alias("tags"), "text", F.md5(F.to_json(F.struct("*"))).alias("record")
    ).where(F.size("tags") >= 1)
    tagged = saved(tagged, "tagged-records")
    totals = tagged.groupBy("collection").agg(F.count(F.lit(1)).alias("total"))
    uses = tagged.select("collection", "record", F.explode("tags").alias("tag"))
    counts = uses.groupBy("collection", "tag").agg(F.count(F.lit(1)).alias("n"))

    topics = _topics(_best_partners(tagged, counts, totals, min_pairs))
    members = topics.join(counts, ["collection", "tag"]).select(
        "collection", "topic", F.lit("hashtag").alias("kind"), F.col("tag").alias("term"), "n"
    )
    carried = uses.join(topics, ["collection", "tag"]).groupBy("collection", "topic", "record")
    carried = carried.agg(F.collect_set("tag").alias("topic_tags"))
    words = carried.join(tagged.select("collection", "record", "text"), ["collection", "record"]).select(
        "collection", "topic", "topic_tags", F.explode(word_tokens("text")).alias("term")
    )
    words = words.where((F.length("term") >= 3) & ~F.array_contains("topic_tags", F.col("term")))
    word_counts = words.groupBy("collection", "topic", "term").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    word_counts = word_counts.select("collection", "topic", F.lit("word").alias("kind"), "term", "n")
    order = Window.partitionBy("collection", "topic", "kind").orderBy(F.col("n").desc(), F.col("term"))
    ranked = members.unionByName(word_counts).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where((F.col("kind") == "hashtag") | (F.col("rank") <= top_words))


def _best_partners(tagged: DataFrame, counts: DataFrame, totals: DataFrame, min_pairs: int) -> DataFrame:
    """(collection, a, b): each hashtag ``a`` with its most associated one."""
    indexed = tagged.select("collection", "tags", F.posexplode("tags").alias("i", "a"))
    pairs = indexed.select("collection", "a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("b"))
    pairs = pairs.groupBy("collection", "a", "b").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_pairs)
    for side in ("a", "b"):
        pairs = pairs.join(counts.select("collection", F.col("tag").alias(side), F.col("n").alias(f"n_{side}")), ["collection", side])
    expected = F.col("n_a") * F.col("n_b") / F.col("total")
    scored = pairs.join(totals, "collection").withColumn("score", (F.col("n_both") - expected) / F.sqrt("n_both"))
    scored = scored.where("score > 0").select("collection", "a", "b", "score")
    both_ways = scored.union(scored.select("collection", "b", "a", "score"))
    return both_ways.groupBy("collection", "a").agg(F.max_by("b", F.struct("score", "b")).alias("b"))


def _topics(links: DataFrame) -> DataFrame:
    """(collection, tag, topic) for linked hashtags."""
    mark = "\u0001"
    ends = [F.concat("collection", F.lit(mark), end).alias(end) for end in ("a", "b")]
    found = connected_components(links.select(*ends))
    node, component = F.split("node", mark), F.split("component", mark)
    return found.select(node[0].alias("collection"), node[1].alias("tag"), component[1].alias("topic"))
