"""Groups of nearly equal vectors, found within the cells of a spherical k-means.

Equal vectors of a label become one node first, so copies cost nothing. Centres are fitted on a bounded
sample, then every node goes to the cell of its nearest centre. Two nearly equal vectors can lie on
different sides of the plane between two cells, but then both are close to it: a node therefore also
visits each later cell whose dividing plane is within reach of the similarity asked for, and no pair is lost.
Cells are compared in blocks of bounded size by matrix products. A block passes on a number of
links and one connection for each node, never its pairs.

Defined cases: vectors that are NULL, empty, zero, of another length than most or that hold NULL or
non-finite entries, and rows without a label, link with nothing and form groups of their own. Equal
vectors link with each other. Rows of the same id share one result: the sum of their links and the smallest group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.storage import stored
from farebox.llm.vectors import common_width, finite_vectors

#: Vectors from which centres are learnt; they fit into the driver, and hold any broad structure.
SAMPLE_ROWS = 20_000
#: Nodes of the largest label that a cell should hold, and the most nodes that a task compares with each other.
CELL_ROWS, BLOCK_ROWS = 2_000, 4_000
ROUNDS = 8


def unit_vectors(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, v): v holds the doubles of the normalised vector, or NULL if the row takes no part."""
    width = common_width(rows, vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, vectors = finite_vectors(batch.column("v"), width)
            largest = np.abs(vectors).max(axis=1, initial=0)
            places, vectors = places[largest > 0], vectors[largest > 0] / largest[largest > 0, None]
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            packed = np.full(batch.num_rows, None, object)
            packed[places] = [v.tobytes() for v in vectors]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())], names=["id", "label", "v"])

    narrow = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("v"))
    return narrow.mapInArrow(run, "id long, label string, v binary")


def matrix(packed: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def fit_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres: each starts at the vector farthest from those before it, so that a crowd of copies
    starts only one; then means and assignments alternate."""
    centres = [sample[0]]
    nearest = sample @ centres[0]
    while len(centres) < cells and nearest.min() < 1 - 1e-9:
        centres.append(sample[nearest.argmin()])
        nearest = np.maximum(nearest, sample @ centres[-1])
    found = np.array(centres)
    for _ in range(ROUNDS):
        cell = (sample @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, cell, sample)
        lengths = np.linalg.norm(sums, axis=1)
        found[lengths > 0] = sums[lengths > 0] / lengths[lengths > 0, None]
    return found


def visits(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, home) for each vector's own cell and for each later one that may hold a similar vector.

    The plane between two centres a and b is at distance v(a - b) / |a - b| from v. A vector beyond it is
    farther from v than that, and similar unit vectors are at most sqrt(2 - 2 * similarity) apart.
    """
    products = vectors @ centres.T
    home = products.argmax(axis=1)
    reach = np.sqrt(2 - 2 * similarity) + 1e-9
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    near = products.max(axis=1, keepdims=True) - products <= reach * apart[home]
    near &= np.arange(len(centres)) > home[:, None]
    near[np.arange(len(vectors)), home] = True
    row, cell = np.nonzero(near)
    return row, cell, home[row] == cell


def block_links(held: pd.DataFrame, asking: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """The links between two sides of a block: for each node with one, how many vectors it links with, and
    a node that it is connected with. Nodes at home on both sides meet once, the smaller one asking."""
    held_nodes, asking_nodes = held["node"].to_numpy(), asking["node"].to_numpy()
    held_copies, asking_copies = held["copies"].to_numpy(), asking["copies"].to_numpy()
    held_vectors, asking_vectors = matrix(held["v"]), matrix(asking["v"])
    at_home = asking["home"].to_numpy()
    group = np.arange(len(held))
    held_links, asking_links = np.zeros(len(held), np.int64), np.zeros(len(asking), np.int64)
    first = np.zeros(len(asking), np.int64)
    for start in range(0, len(asking), 256):
        stripe = slice(start, start + 256)
        linked = asking_vectors[stripe] @ held_vectors.T >= similarity
        linked &= ~at_home[stripe, None] | (asking_nodes[stripe, None] < held_nodes)
        held_links += asking_copies[stripe] @ linked
        asking_links[stripe] = linked @ held_copies
        for row in np.flatnonzero(linked.any(axis=1)):
            groups = group[linked[row]]
            if groups.min() != groups.max():
                group[np.isin(group, groups)] = groups.min()
            first[start + row] = linked[row].argmax()
    met, asked = held_links > 0, asking_links > 0
    return pd.DataFrame({
        "node": np.concatenate((held_nodes[met], asking_nodes[asked])),
        "links": np.concatenate((held_links[met], asking_links[asked])),
        "other": np.concatenate((held_nodes[group[met]], held_nodes[group[first[asked]]]))})


def links(nodes: DataFrame, similarity: float, cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(node, links, other) from all blocks, for nodes (node, label, v, copies)."""
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = nodes.select("v").orderBy(F.xxhash64("v"), "v").limit(SAMPLE_ROWS).collect()
    cells = min(-(-largest // cell_rows), max(1, len(sample) // 16))
    centres = fit_centres(matrix([s.v for s in sample]), cells) if sample else np.zeros((1, 1))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                block = batch.slice(start, 1024)
                row, cell, home = visits(matrix(block.column("v").to_pylist()), centres, similarity)
                taken = block.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(home)], names=[*taken.schema.names, "cell", "home"])

    placed = nodes.select("node", "label", "v", "copies").mapInArrow(to_cells, "node long, label string, v binary, copies long, cell long, home boolean")
    crowded = placed.groupBy("label", "cell").count().where(F.col("count") > block_rows) \
        .select("label", "cell", F.ceil(F.col("count") / block_rows).cast("long").alias("parts"))
    parts, own = F.coalesce("parts", F.lit(1)), F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    every = F.sequence(F.lit(0).cast("long"), parts - 1)
    as_asking = F.transform(every, lambda p: F.struct(p.alias("held"), own.alias("asking")))
    as_held = F.transform(every, lambda p: F.struct(own.alias("held"), p.alias("asking")))
    blocks = F.when(F.col("home"), F.array_distinct(F.concat(as_asking, as_held))).otherwise(as_asking)
    tiled = placed.join(crowded, ["label", "cell"], "left").select("*", own.alias("own"), F.explode(blocks).alias("block"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return block_links(block[block["home"] & (block["own"] == block["held_part"])], block[block["own"] == block["asking_part"]], similarity)

    rows = tiled.select("node", "label", "v", "copies", "cell", "home", "own", F.col("block.held").alias("held_part"), F.col("block.asking").alias("asking_part"))
    return rows.groupBy("label", "cell", "held_part", "asking_part").applyInPandas(compare, "node long, links long, other long")


def near_groups(rows: DataFrame, similarity: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per id: n_links, component_id (the smallest id of its group) and kept (whether it is that id)."""
    vectors = stored(unit_vectors(rows, key, vector, label), "unit-vectors")
    usable = F.col("v").isNotNull() & F.col("label").isNotNull()
    nodes = vectors.where(usable).groupBy("label", "v").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    found = stored(links(nodes, similarity, cell_rows, block_rows), "vector-links")
    connected = components(found.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = nodes.drop("v", "label").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(connected, "node", "left")
    grouped = counted.withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    known = grouped.join(least, "component").join(nodes.select("node", "label", "v"), "node") \
        .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = vectors.where(usable).join(known, ["label", "v"]).select("id", "n_links", "component_id")
    alone = vectors.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    by_id = linked.unionByName(alone).groupBy("id").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return by_id.select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that share a label and have a cosine of 0.98 or more, linked directly or in steps."""
    return near_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
