"""Mix sources to target weights by temperature.

A source's weight is its share of all words to the power of an exponent between 0 (all sources equal)
and 1 (as they are), normalised. The exponent is found by bisection: the greatest with which the mix
reaches the target entropy, but not so small that a source would be repeated more often than allowed.

The weights are realised as whole passes over each source and a last partial pass. A source is dealt
into blocks by a hash; each pass is a new permutation of the blocks, and the last one ends where the
source's word budget ends, inside a block if need be. That block is counted in ``CELLS`` cells, and only
the cell in which the budget ends is read in order. By default the budget is the least with which every
document is used at least once, so no document is lost.

Rows of a NULL source are a source of their own. Texts without words go through once. Repeated rows
are dealt like others, an empty table gives an empty mix. Columns may have any names; those called
``pass_no`` or ``block_place`` give way to the mix's own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A block table of up to so many rows (a few MB) is sent to all tasks; a larger one is joined by shuffle.
SENT_ROWS = 100_000
CELLS = 4096


def weights_for(words: list[float], entropy: float, repeats: float) -> list[float]:
    """Weights of sources with so many words. ``entropy`` is a share of the greatest possible;
    ``repeats`` limits how often a source is read for one reading of the least repeated."""
    shares = [w / sum(words) for w in words]
    smallest, largest = min(shares), max(shares)

    def at(exponent: float) -> list[float]:
        raised = [s ** exponent for s in shares]
        return [r / sum(raised) for r in raised]

    def flat_enough(exponent: float) -> bool:
        return -sum(w * math.log(w) for w in at(exponent)) >= entropy * math.log(len(shares)) - 1e-12

    def bisect(holds, good: float, bad: float) -> float:
        if holds(bad):
            return bad
        for _ in range(60):
            middle = (good + bad) / 2
            good, bad = (middle, bad) if holds(middle) else (good, middle)
        return good

    flat = bisect(flat_enough, 0.0, 1.0)
    allowed = bisect(lambda e: (largest / smallest) ** (1 - e) <= repeats, 1.0, 0.0)
    return at(max(flat, allowed))


def mix(docs: DataFrame, entropy: float = 0.9, repeats: float = 2.0, budget: float | None = None, blocks: int = 256,
        seed: int = 1, source: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of the chosen documents, with ``pass_no`` (from 0) and ``block_place``, the place of
    the document's block in that pass. ``budget`` is a number of words for the whole mix."""
    spark = docs.sparkSession
    plain = docs.toDF(*(f"column{i}" for i in range(len(docs.columns))))  # no name can clash with those below
    source, key, text = (plain.columns[docs.columns.index(c)] for c in (source, key, text))
    dealt = plain.withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        "_block": F.pmod(F.xxhash64(F.lit(seed), key, F.length(text)), F.lit(blocks)).cast("int"),
        "_words": F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")})
    counted = dealt.groupBy("_source", "_block").agg(F.sum("_words").alias("in_block")).checkpoint()
    totals = [r for r in counted.groupBy("_source").agg(F.sum("in_block").alias("n")).orderBy("_source").collect()]  # a row for each source
    filled = [r for r in totals if r.n]
    passes = {r["_source"]: 1.0 for r in totals}
    if filled:
        weights = weights_for([r.n for r in filled], entropy, repeats)
        least = max(r.n / w for r, w in zip(filled, weights, strict=True))
        passes |= {r["_source"]: (budget or least) * w / r.n for r, w in zip(filled, weights, strict=True)}
    plan = spark.createDataFrame([(s, float(round(p, 9))) for s, p in passes.items()] or [("", 0.0)], "_source string, passes double")

    order = Window.partitionBy("_source", "pass_no").orderBy(F.xxhash64(F.lit(seed), "_block", "pass_no"), "_block")
    chosen = (counted.join(F.broadcast(plan), "_source")
              .withColumn("whole", F.sum("in_block").over(Window.partitionBy("_source")))
              .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes"), F.lit(1)).cast("int") - 1)))
              .withColumn("room", F.round((F.col("passes") - F.col("pass_no")) * F.col("whole"))
                          - F.sum("in_block").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("in_block"))
              .withColumn("block_place", F.row_number().over(order) - 1)
              .where((F.col("room") > 0) | (F.col("passes") - F.col("pass_no") >= 1))
              .withColumn("full", (F.col("room") >= F.col("in_block")) | (F.col("passes") - F.col("pass_no") >= 1))
              .select("_source", "_block", "pass_no", "block_place", "room", "full"))
    if len(totals) * blocks * (math.ceil(max(passes.values(), default=1)) or 1) <= SENT_ROWS:
        chosen = F.broadcast(chosen)
    joined = dealt.join(chosen, ["_source", "_block"])
    # only the one block in which a source's budget ends is looked into
    by = ["_source", "_block", "pass_no"]
    ending = joined.where(~F.col("full")).withColumn("_order", F.xxhash64(F.lit(seed), key, "pass_no")) \
        .withColumn("_cell", F.pmod("_order", F.lit(CELLS)).cast("int"))
    earlier = F.sum("in_cell").over(Window.partitionBy(by).orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)) - F.col("in_cell")
    cells = ending.groupBy(*by, "_cell").agg(F.sum("_words").alias("in_cell")).withColumn("_earlier", earlier)
    within = Window.partitionBy(*by, "_cell").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, 0)
    partial = (ending.join(cells, [*by, "_cell"])
               .where(F.col("_earlier") < F.col("room"))
               .withColumn("_before", F.col("_earlier") + F.sum("_words").over(within) - F.col("_words"))
               .where(F.col("_before") < F.col("room")))
    columns = [F.col(c).alias(name) for c, name in zip(plain.columns, docs.columns, strict=True) if name not in ("pass_no", "block_place")]
    columns += [F.col("pass_no"), F.col("block_place")]
    return joined.where("full").select(columns).unionByName(partial.select(columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source: which document is read in which pass, and where."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "source", "pass_no", "block_place")
