"""Connected components of a graph given as links, without moving it to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored


#: A task joins up so many nodes at a time.
HELD = 200_000


def joined_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the links of a task, each node with the least one that they reach."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            least, other = sorted((top(a), top(b)))
            above[other] = least
        if len(above) >= HELD:
            yield pa.RecordBatch.from_pydict({"a": list(above), "b": [top(node) for node in above]})
            above.clear()
    yield pa.RecordBatch.from_arrays([pa.array(list(above), pa.int64()), pa.array([top(node) for node in above], pa.int64())], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its least node.

    Tasks first join up ``HELD`` links each, which shortens long chains. Then every round a node takes the least label among its own and its neighbours', then the label of
    that label, so long chains halve. Every round is stored: Spark then knows the sizes of the tables, so it
    broadcasts small ones, and the shuffle files of the round go at once.
    """
    near = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    tasks = -(-links.count() // HELD) or 1
    both = stored(links.select("a", "b").coalesce(tasks).mapInArrow(joined_in_task, "a long, b long").select(near.alias("near")).select("near.*"), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        after = stored(least.join(jump, "label").select("node", "old", F.least("label", "next").alias("component")), "labels")
        if not after.where("component < old").take(1):
            return after.select("node", "component")
        labels = after.select("node", "component")
