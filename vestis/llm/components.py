"""Connected components of a large graph by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.llm.storage import checkpointed

#: So many links are followed in a single task, which takes less time than the rounds that they would need.
FEW_LINKS = 500_000


def follow_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, root) of all links in ``batches``."""
    towards: dict[int, int] = {}

    def root(node: int) -> int:
        while (onward := towards.setdefault(node, node)) != node:
            towards[node] = node = towards[onward]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            towards[root(a)] = root(b)
    nodes = list(towards)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())], ["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes share a root if links connect them.

    In each round every node joins the one of its neighbours and itself that
    comes first in that round's random order, and the links are redrawn
    between the joined nodes. This at least halves long chains on average, so
    the rounds grow with the logarithm of the largest component. Once no more
    than ``FEW_LINKS`` are left, one task follows them. Nothing is gathered on
    the driver, and a node with many links is pre-aggregated where the links lie.
    """
    links = checkpointed(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    rounds = []
    while (left := links.count()):
        if left <= FEW_LINKS:
            rounds.append(checkpointed(links.coalesce(1).mapInArrow(follow_links, "node long, root long")))
            break
        order = lambda node, k=len(rounds): F.struct(F.xxhash64(node, F.lit(k)).alias("order"), F.col(node).alias("node"))
        joined = checkpointed(
            links.select("a", "b").union(links.select("b", "a"))
            .groupBy("a").agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", order("a"))["node"].alias("root")))
        rounds.append(joined)
        ends = [joined.select(F.col("node").alias(c), F.col("root").alias(f"new_{c}")) for c in ("a", "b")]
        links = checkpointed(
            links.join(ends[0], "a").join(ends[1], "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = checkpointed(earlier.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")))
    return roots
