"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of each
other, and so do their projections on any orthonormal axes. Vectors are projected
on the leading principal axes, sorted by the cells of a grid of width epsilon, and
the sequence is cut into blocks of bounded length. Blocks whose boxes are further
apart than epsilon are never compared. Two blocks are joined by halving their
intervals, which skips distant halves as well, down to leaves that are compared
with exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.components import components
from lakehold.llm.text import stored

#: Principal axes of the grid.
AXES = 4
#: Numbers in a block of the sequence (4 MB). A block is sent once for each block near it, so larger ones move less.
BLOCK_NUMBERS = 1 << 19
#: Vectors in a leaf of the recursion.
LEAF = 256
#: Vectors that the axes are fitted on. They only set how much can be skipped, never what is found.
AXES_SAMPLE = 2000

TAGGED = "label string, dim int, id long, copies long, v array<double>, place array<double>, block long, position long"


def _axes(spark: SparkSession, vectors: DataFrame) -> np.ndarray:
    """Leading principal axes of a sample of the vectors that have its first one's length."""
    sample = [np.asarray(r["v"], float) for r in vectors.orderBy("h1").limit(AXES_SAMPLE).select("v").collect()]
    if not sample:
        return np.zeros((0, AXES))
    x = np.stack([v / np.linalg.norm(v) for v in sample if len(v) == len(sample[0])])
    axes = np.linalg.svd(x - x.mean(0), full_matrices=False)[2][:AXES].T
    return np.pad(axes, ((0, 0), (0, AXES - axes.shape[1])))


def _projected(axes: np.ndarray, epsilon: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            units = [v / np.linalg.norm(v) for v in pdf["v"]]
            places = [u @ axes if len(u) == len(axes) else np.zeros(AXES) for u in units]
            yield pdf.assign(v=units, place=places, cell=[np.floor(p / epsilon).astype(np.int64) for p in places])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks of a sorted partition: a new one after BLOCK_NUMBERS numbers or with another label or length."""
    block, rows, last = (TaskContext.get().partitionId() << 32), 0, None
    for batch in batches:
        blocks, positions = [], []
        for key in zip(batch["label"].to_pylist(), batch["dim"].to_pylist(), strict=True):
            if last is not None and (key != last or rows >= max(LEAF, BLOCK_NUMBERS // key[1])):
                block, rows = block + 1, 0
            last, rows = key, rows + 1
            blocks.append(block)
            positions.append(rows)
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("label", "dim", "id", "copies", "v", "place")), pa.array(blocks, pa.int64()), pa.array(positions, pa.int64())], ["label", "dim", "id", "copies", "v", "place", "block", "position"])


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of every item's component, given links between ``n`` items."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _joined(cosine: float, epsilon: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        """Join two blocks, or one with itself: each linked vector's number of partners and its smallest relative."""
        pdf = pdf.sort_values(["block", "position"], kind="stable")
        v, p = np.stack(pdf["v"].to_numpy()), np.stack(pdf["place"].to_numpy())
        ids, copies, blocks = pdf["id"].to_numpy(), pdf["copies"].to_numpy(), pdf["block"].to_numpy()
        cut = int(np.searchsorted(blocks, blocks[-1]))
        counts, root = np.zeros(len(v), np.int64), np.arange(len(v))

        def join(a: int, b: int, c: int, d: int) -> None:
            nonlocal root
            gap = np.maximum(0, np.maximum(p[a:b].min(0) - p[c:d].max(0), p[c:d].min(0) - p[a:b].max(0)))
            if (gap * gap).sum() > (epsilon + 1e-9) ** 2:
                return
            if max(b - a, d - c) > LEAF:
                halves = lambda x, y: [(x, (x + y) // 2), ((x + y) // 2, y)] if y - x > LEAF else [(x, y)]
                for x in halves(a, b):
                    for y in halves(c, d):
                        if x <= y:
                            join(*x, *y)
                return
            i, j = np.nonzero(v[a:b] @ v[c:d].T >= cosine)
            i, j = i + a, j + c
            i, j = i[i < j], j[i < j]
            if len(i):
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
                root = _forest(np.concatenate([i, np.arange(len(v))]), np.concatenate([j, root]), len(v))

        join(0, cut or len(v), cut, len(v))
        hit = counts > 0
        return pd.DataFrame({"a": ids[hit], "b": ids[root[hit]], "links": counts[hit]})

    return run


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is at least ``cosine``.

    Returns one row per vector with ``key, n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key reachable by links, itself included) and ``kept`` (whether it
    is that vector). Null labels, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing; vectors of different length don't link either. Repeated rows
    count as vectors of their own. Keys are integers; a row without one links with nothing.
    """
    spark = embeddings.sparkSession
    epsilon = float(np.sqrt(2 - 2 * cosine))
    v = F.col("v")
    fine = F.col("id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("v"))
    # Equal vectors stand for one; two hashes name them.
    hashed = rows.withColumn("fine", F.coalesce(fine, F.lit(False))).withColumns({"h1": F.when(F.col("fine"), F.xxhash64("v")), "h2": F.when(F.col("fine"), F.hash("v"))})
    same = ["label", "h1", "h2"]
    distinct = stored(spark, hashed.where("fine").groupBy(*same).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")), "distinct-vectors")

    schema = "label string, dim int, id long, copies long, v array<double>, place array<double>, cell array<long>"
    blank = F.lit(None)
    ready = distinct.select("label", F.size("v").alias("dim"), "id", "copies", "v", blank.cast("array<double>").alias("place"), blank.cast("array<long>").alias("cell"))
    placed = stored(spark, ready.mapInPandas(_projected(_axes(spark, distinct), epsilon), schema), "placed-vectors")
    order = ["label", "dim", "cell", "id"]
    blocks = stored(spark, placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_cut, TAGGED), "vector-blocks")

    box = [f(F.col("place")[k]).alias(f"{name}{k}") for k in range(AXES) for name, f in (("lo", F.min), ("hi", F.max))]
    boxes = stored(spark, blocks.groupBy("block", "label", "dim").agg(*box), "vector-boxes")
    cell = lambda c: F.floor(F.col(c) / epsilon)
    left = boxes.withColumn("cell", F.explode(F.sequence(cell("lo0"), cell("hi0"))))
    right = boxes.withColumn("cell", F.explode(F.sequence(cell("lo0") - 1, cell("hi0") + 1)))
    right = right.select("label", "dim", "cell", *[F.col(c).alias(f"r_{c}") for c in boxes.columns if c not in ("label", "dim")])
    gaps = [F.greatest(F.lit(0.0), F.col(f"lo{k}") - F.col(f"r_hi{k}"), F.col(f"r_lo{k}") - F.col(f"hi{k}")) for k in range(AXES)]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= (epsilon + 1e-9) ** 2
    pairs = left.join(right, ["label", "dim", "cell"]).where((F.col("block") <= F.col("r_block")) & near).select("block", F.col("r_block").alias("other")).distinct()
    parts = pairs.select(F.struct("block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    members = parts.join(blocks, "block").select("pair", "block", "position", "id", "copies", "v", "place")
    found = stored(spark, members.groupBy("pair").applyInPandas(_joined(cosine, epsilon), "a long, b long, links long"), "vector-links")

    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(spark, found.select("a", "b")).withColumnRenamed("node", "id")
    stats = distinct.select(*same, "id", "copies").join(links, "id", "left").join(groups, "id", "left").select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = hashed.select("id", F.when(F.col("fine"), F.col("label")).alias("label"), "h1", "h2").join(stats, same, "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
