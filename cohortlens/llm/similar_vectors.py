"""Groups of embeddings whose cosine reaches a limit, exact and spread over tasks.

Vectors are put in order along the cover tree of a small sample, cut into parts
of equal size, and each part gets a cover tree of its own.  Two parts are
compared only if their covering angles allow a similar pair between them.
A crowd of near copies may fill many parts; inside it whole nodes are counted
at once, so no list of its pairs ever exists.

Vectors without any structure cannot be told apart by such bounds: then every
pair of parts is compared.  The number of parts grows with the power 2/3 of the
number of vectors, so that both the size of a part and the number of copies
that are sent around grow more slowly than the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored
from cohortlens.llm.components import connected_components
from cohortlens.llm.cover_tree import SLACK, CoverTree, build, similar_pairs, unit_vectors

#: Vectors of the sample along which all others are ordered.
SAMPLE_VECTORS = 512
#: Vectors up to which one part is enough.
PART_VECTORS = 8192


def matrix(column, dimensions: int) -> np.ndarray:
    """A list column as unit vectors; shorter lists are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    filled = np.arange(dimensions) < lengths[:, None]
    rows = np.zeros(filled.shape)
    rows[filled] = column.flatten().to_numpy(zero_copy_only=False)
    return unit_vectors(rows)


def _ordered_rows(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """The vectors with a row number and the number of their nearest centre."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres.astype(np.float32))

    def nearest(batches):
        for batch in batches:
            own = matrix(batch["embedding"], shared.value.shape[1]).astype(np.float32)
            cell = (own @ shared.value.T).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        nearest, f"vec_id bigint, embedding {kind}, row bigint, cell int")


def _parts(rows: DataFrame, n_parts: int) -> DataFrame:
    """Cuts the rows, in the order of their cells, into parts of equal size."""
    sizes = rows.groupBy("cell").count().orderBy("cell").collect()  # at most SAMPLE_VECTORS rows
    before = np.cumsum([0, *(size["count"] for size in sizes)]).tolist()
    cells = rows.sparkSession.createDataFrame(
        [(size["cell"], low, size["count"]) for size, low in zip(sizes, before)], "cell int, low bigint, size bigint")
    place = F.col("low") + F.col("size") * (F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20))
    return rows.join(F.broadcast(cells), "cell").select(
        F.floor(place * n_parts / before[-1]).cast("int").alias("part"), "row", "vec_id", "embedding")


def _trees(parts: DataFrame, dimensions: int, least_cosine: float) -> DataFrame:
    """One cover tree per part; its first row carries the middle of the part and the largest angle to it."""
    def tree(table: pa.Table) -> pa.Table:
        own = matrix(table["embedding"], dimensions)
        order, first_level = build(own, least_cosine)
        middle = own.mean(axis=0)
        middle = own[0] if not middle.any() else middle / np.linalg.norm(middle)
        nothing = [None] * (len(own) - 1)
        return table.take(order).append_column("place", pa.array(np.arange(len(own)), pa.int32())).append_column(
            "first_level", pa.array(first_level, pa.int32())).append_column(
            "middle", pa.array([middle.tolist(), *nothing], pa.list_(pa.float64()))).append_column(
            "angle", pa.array([float(np.arccos(np.clip(own @ middle, -1, 1)).max()), *nothing], pa.float64()))

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in parts.schema)
    return parts.groupBy("part").applyInArrow(
        tree, f"{columns}, place int, first_level int, middle array<double>, angle double")


def _meetings(trees: DataFrame, least_cosine: float) -> DataFrame:
    """For every part the pairs of parts, itself included, that can hold similar vectors."""
    roots = trees.where("place = 0").select("part", "middle", "angle")
    known = roots.toArrow()  # one row per part
    shared = trees.sparkSession.sparkContext.broadcast(
        (known["part"].to_numpy(), np.array(known["middle"].to_pylist()), known["angle"].to_numpy()))

    def meet(batches):
        part, middle, angle = shared.value
        for batch in batches:
            for own, at, reach in zip(*(batch[name].to_pylist() for name in ("part", "middle", "angle"))):
                apart = np.arccos(np.clip(middle @ np.array(at), -1, 1))
                other = part[(apart <= angle + reach + np.arccos(least_cosine) + SLACK) | (part == own)]
                sides = np.full(len(other), own, np.int32), np.minimum(own, other), np.maximum(own, other)
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int32()) for side in sides],
                                                 ["part", "low", "high"])

    return roots.mapInArrow(meet, "part int, low int, high int")


def similar_vectors(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """Links between vectors with a cosine of at least ``least_cosine``, in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly) and ``component_id``, the smallest ``vec_id`` that links reach.
    Rows that repeat a ``vec_id`` count as vectors of their own.  An embedding
    that is null, empty or all zero, or that holds a null or a number that is
    not finite, links with nothing.  Shorter embeddings count as ending in
    zeros.
    """
    usable = F.expr("""coalesce(exists(embedding, x -> x <> 0) AND forall(embedding,
        x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')), false)""")
    columns = vectors.select(F.col("vec_id").cast("long"), "embedding")
    good = columns.where(usable)
    sample = good.orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE_VECTORS).select("embedding").toArrow()
    total, dimensions = good.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return columns.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    centres = matrix(sample["embedding"], dimensions)
    centres = centres[build(centres, least_cosine)[0]]

    rows = stored(_ordered_rows(good, centres), "ordered-vectors")
    n_parts = math.ceil((total / PART_VECTORS) ** (2 / 3))
    trees = stored(_trees(_parts(rows, n_parts), dimensions, least_cosine), "cover-trees")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("place", "ascending")])
        own, levels = matrix(table["embedding"], dimensions), table["first_level"].to_numpy()
        second = int(np.searchsorted(table["part"].to_numpy(), table["high"][0].as_py()))
        halves = [CoverTree(own[at], levels[at]) for at in (slice(0, second), slice(second, None)) if len(own[at])]
        n_links, root = similar_pairs(halves[0], halves[1] if second else None, least_cosine)
        linked = np.flatnonzero(n_links)
        found, least = table.take(linked), table.take(root[linked])
        return pa.table({"row": found["row"], "vec_id": found["vec_id"], "n_links": n_links[linked],
                         "root_row": least["row"], "root_id": least["vec_id"]})

    found = stored(trees.join(_meetings(trees, least_cosine), "part")
                   .select("low", "high", "part", "place", "first_level", "row", "vec_id", "embedding")
                   .groupBy("low", "high").applyInArrow(
                       compare, "row bigint, vec_id bigint, n_links bigint, root_row bigint, root_id bigint"),
                   "vector-links")
    components = connected_components(found.select(
        F.struct("vec_id", "row").alias("a"), F.struct(F.col("root_id").alias("vec_id"), F.col("root_row").alias("row"))
        .alias("b"))).select("node.row", F.col("component.vec_id").alias("component_id"))
    groups = found.groupBy("row").agg(F.sum("n_links").alias("n_links")).join(components, "row", "left")
    linkable = rows.select("row", "vec_id").join(groups, "row", "left").select("vec_id", "n_links", "component_id")
    alone = columns.where(~usable).select("vec_id", F.lit(None).cast("long").alias("n_links"),
                                          F.lit(None).cast("long").alias("component_id"))
    return linkable.unionByName(alone).select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                              F.coalesce("component_id", "vec_id").alias("component_id"))
