"""Whitening of embeddings with distributed block matrices.

Whitened vectors have a mean of zero, a variance of one in every component and no
correlation between components, so that distances count all directions alike. The
centred rows become a Spark ``BlockMatrix``; its transpose times itself is the scatter
matrix, whose eigenvectors are found locally, since it is as small as the vectors are
wide. A second product with the whitening matrix projects all rows.

Entries are counted in whole steps (64 to a unit by default) and centred on the whole
step nearest to their mean. Such small whole numbers multiply and add up exactly in any
order: a task that runs again after a lost executor cannot change the result, and the
blocks compress well when they are shuffled. The remaining fraction of a step is
subtracted afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix, RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.locations import written

BLOCK_ROWS = 1024
BLOCKS = 20_000  # the driver plans products from a list of this many blocks at most
LARGEST = 1 << 40  # steps
_PARTITION_BITS = 33  # of monotonically_increasing_id, below the number of the partition


@dataclass(frozen=True)
class Whitened:
    """``rows``: the usable input rows with ``whitened`` (array of double) and ``deviation``
    (the squared distance from the mean in steps, times the squared number of rows; null
    where it exceeds a long). ``explained``: each component's share of the variance.
    ``identity_error``: how far the covariance of the whitened rows is from the identity."""

    rows: DataFrame
    count: int
    explained: list[float]
    identity_error: float


def in_steps(vector: str, steps: int) -> Column:
    """The entries as whole steps; null if the vector is null or any entry is null, not
    finite or beyond ``LARGEST`` steps."""
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    fits = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(scaled, lambda c: F.floor(c)))


def indexed(rows: DataFrame) -> DataFrame:
    """``rows`` stored with ``_index``, counting from 0 without gaps."""
    stored = written(rows.withColumn("_at", F.monotonically_increasing_id()), "indexed")
    part = F.shiftright("_at", _PARTITION_BITS).alias("_part")
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = stored.groupBy(part).agg(F.count(F.lit(1)).alias("_rows")).select("_part", before.alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1))
    # One row per partition: small however many rows there are.
    numbered = stored.withColumn("_part", part).join(F.broadcast(counts), "_part")
    return numbered.withColumn("_index", F.col("_before") + place).drop("_at", "_part", "_before")


def multiply(left: BlockMatrix, right: BlockMatrix, tasks: int = 1) -> BlockMatrix:
    """``left`` times ``right``, the blocks of each result block dealt to ``tasks`` tasks.
    Python's own method has no such number, and one task would get all of a long matrix."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def block_rows_of(matrix: BlockMatrix, block_rows: int, width: int) -> DataFrame:
    """``_index, whitened`` for every row of a matrix of one block column."""
    blocks = callMLlibFunc("getMatrixBlocks", matrix._java_matrix_wrapper._java_model).toDF("place", "m")
    blocks = blocks.select(F.col("place._1").alias("block"), F.unwrap_udt("m").alias("m"))
    # Blocks hold their entries column by column.
    row = lambda r: F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda c: F.get("m.values", c * F.col("m.numRows") + r))
    rows = F.transform(F.sequence(F.lit(0), F.col("m.numRows") - 1), row)
    return blocks.select("block", F.posexplode(rows).alias("at", "whitened")).select(
        (F.col("block").cast("long") * block_rows + F.col("at")).alias("_index"), "whitened"
    )


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 32, steps: int = 64) -> Whitened | None:
    """Whitens ``vector_col`` onto its ``components`` directions of largest variance.

    Rows whose vector is null, empty or has an entry that is null, not finite or
    immense are left out, as are those of another length than most (of equally frequent
    lengths the greatest counts). Repeated rows and ids stay as they are. Directions
    without variance are no components. None if no row or no variance is left.
    """
    kept = vectors.columns
    usable = vectors.withColumn("_steps", in_steps(vector_col, steps)).where("_steps is not null")
    lengths = usable.groupBy(F.size("_steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    width, count = lengths["length"], lengths["count"]
    rows = indexed(usable.where(F.size("_steps") == width))
    sums = list(rows.agg(*[F.sum(F.get("_steps", F.lit(i))) for i in range(width)]).first())

    middle = [round(s / count) for s in sums]
    rest = np.array([(s - m * count) / count for s, m in zip(sums, middle)])
    centred = F.zip_with("_steps", F.array(*map(F.lit, middle)), lambda x, m: (x - m).cast("double"))
    block_rows = max(BLOCK_ROWS, -(-count // BLOCKS))
    indexed_rows = MLUtils.convertVectorColumnsFromML(rows.select("_index", array_to_vector(centred).alias("row")), "row")
    # Products look at the blocks several times; without this each look would gather them anew.
    matrix = IndexedRowMatrix(indexed_rows, count, width).toBlockMatrix(block_rows, width).persist(StorageLevel.MEMORY_AND_DISK)
    scatter = multiply(matrix.transpose(), matrix, tasks=-(-count // (8 * block_rows))).toLocalMatrix().toArray()

    covariance = scatter / count - np.outer(rest, rest)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(values)[::-1][:components]
    order = order[values[order] > max(values[-1], 0) * width * np.finfo(float).eps]
    if not len(order):
        return None
    whitening = directions[:, order] / np.sqrt(values[order])
    block = ((0, 0), Matrices.dense(width, len(order), whitening.ravel(order="F")))
    right = BlockMatrix(vectors.sparkSession.sparkContext.parallelize([block], 1), width, len(order))
    offset = F.array(*[F.lit(float(x)) for x in rest @ whitening])
    projected = block_rows_of(multiply(matrix, right), block_rows, len(order))
    projected = written(projected.withColumn("whitened", F.zip_with("whitened", offset, lambda x, o: x - o)), "projected")

    as_vectors = MLUtils.convertVectorColumnsFromML(projected.select(array_to_vector("whitened").alias("row")), "row")
    # RowMatrix divides by one less than the number of rows.
    achieved = RowMatrix(as_vectors).computeCovariance().toArray() * ((count - 1) / count)
    distance = F.zip_with("_steps", F.array(*map(F.lit, sums)), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(count)), s))
    squares = F.aggregate(distance, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    result = rows.withColumn("deviation", squares).select("_index", *[c for c in kept if c not in ("deviation", "whitened")], "deviation")
    return Whitened(
        result.join(projected, "_index").drop("_index"),
        count,
        [float(v) for v in values[order] / np.trace(covariance)],
        float(np.abs(achieved - np.eye(len(order))).max()),
    )
