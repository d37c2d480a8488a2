"""Whitening embeddings: uncorrelated components of unit variance, by distributed block matrices.

The centred rows are numbered and cut into tiles of equal height, the blocks of
a block matrix.  Its transpose times itself gives the scatter matrix, whose
eigenvectors are found on the driver (as many rows and columns as a vector has
entries), and a second product projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regweave.session import stored

TILE_ROWS = 1024
# Tiles whose products one task adds up.
GROUP_TILES = 32

COLUMNS = "vec_id long, component int, n long, deviation {kind}, whitened double, explained double, identity_error double"


def usable(vector: str) -> Column:
    """True for vectors with at least one entry and none that is null, NaN or infinite."""
    def entry(v: Column) -> Column:
        return v.isNotNull() & (F.abs(v.cast("double")) < F.lit(float("inf")))  # NaN is above infinity
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, entry)


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` stored with ``row``, a number from 0 without gaps."""
    placed = stored(df.withColumn("_at", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row for each partition that was written.
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    starts = counts.select("_part", before.alias("_before"))
    return (placed.withColumn("_part", part).join(starts, "_part")
            .withColumn("row", F.col("_before") + F.col("_at") % 2**33).drop("_at", "_part", "_before"))


def _tiles(numbered: DataFrame, centre: np.ndarray) -> DataFrame:
    """``(tile, cells)``: the centred vectors of ``TILE_ROWS`` consecutive rows, column by column."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("row").combine_chunks()
        matrix = table["embedding"].chunk(0).flatten().to_numpy(False).reshape(len(table), -1) - centre
        return pa.table({"tile": [table["row"][0].as_py() // TILE_ROWS], "cells": pa.array([matrix.tobytes("F")], pa.binary())},
                        pa.schema([("tile", pa.int32()), ("cells", pa.binary())]))

    tile = F.floor(F.col("row") / TILE_ROWS).alias("tile")
    return numbered.select("row", "embedding").groupBy(tile).applyInArrow(pack, "tile int, cells binary")


def _block_matrix(tiles: DataFrame, rows: int, width: int, groups: int = 1) -> BlockMatrix:
    """The tiles below each other; with ``groups``, dealt out over as many columns of blocks."""
    def block(tile) -> tuple:
        cells = np.frombuffer(tile.cells)
        return (tile.tile, tile.tile % groups), DenseMatrix(len(cells) // width, width, cells)
    return BlockMatrix(tiles.rdd.map(block), TILE_ROWS, width, rows, width * groups)


def scatter(tiles: DataFrame, rows: int, width: int) -> np.ndarray:
    """The transpose of the tiles' matrix times itself.

    A product's block is made in one task, so the tiles are dealt out over
    columns of blocks; only tiles of one column meet, and the sum of the blocks
    on the diagonal is the product of the whole.
    """
    matrix = _block_matrix(tiles, rows, width, -(-rows // (TILE_ROWS * GROUP_TILES)))
    return matrix.transpose().multiply(matrix).blocks.map(lambda block: block[1].toArray()).treeReduce(np.add)


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors over the root of their eigenvalue, as columns by falling eigenvalue, and each one's share of the variance.

    Directions without variance, up to rounding, are left out.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > np.trace(covariance) * len(covariance) * np.finfo(float).eps
    return vectors[:, real] / np.sqrt(values[real]), values[real] / np.trace(covariance)


def _unpack(width: int):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, cells in zip(batch.column("tile").to_pylist(), batch.column("cells").to_pylist()):
                matrix = np.frombuffer(cells).reshape(width, -1).T
                ends = np.arange(len(matrix) + 1, dtype=np.int32) * width
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tile * TILE_ROWS + np.arange(len(matrix))), pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))],
                    ["row", "values"])
    return unpack


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The first principal components of all vectors, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers.  Returns one
    row for each vector and component: ``(vec_id, component, n, deviation,
    whitened, explained, identity_error)``.  ``component`` counts from 1 by
    falling variance, ``explained`` is its share of all variance, and
    ``identity_error`` tells how far the covariance of all returned values is
    from the identity.  ``n`` is the number of vectors and ``deviation`` the
    squared distance of ``n`` times the vector from the sum of all vectors:
    exact for whole numbers, null beyond the range of a long.

    Vectors that are null or empty or hold a null, NaN or infinite entry are
    left out, as are those of another length than most have (the longer of two
    equally frequent lengths counts).  Repeated rows, also those with equal or
    null ids, count and come back each on their own.  Components without variance
    are left out, so vectors that are all equal give no rows, nor does an empty table.
    """
    spark = vectors.sparkSession
    whole = vectors.schema["embedding"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "bigint" if whole else "double"
    given = vectors.where(usable("embedding")).select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("embedding"))
    common = (given.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), F.desc("width")).first())
    nothing = spark.createDataFrame([], COLUMNS.format(kind=kind))
    if common is None:
        return nothing
    width, n = common["width"], common["n"]
    numbered = _numbered(given.where(F.size("embedding") == width))
    entries = numbered.select(F.posexplode("embedding").alias("place", "entry"))
    sums = [r["total"] for r in entries.groupBy("place").agg(F.sum("entry").alias("total")).orderBy("place").collect()]

    tiles = stored(_tiles(numbered, np.array([s / n for s in sums])), "tiles")
    whiten, shares = whitening_matrix(scatter(tiles, n, width) / n, components)
    k = len(shares)
    if k == 0:
        return nothing
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, k, whiten.ravel("F")))], 1), width, k, width, k)
    product = _block_matrix(tiles, n, width).multiply(right)
    projected = stored(spark.createDataFrame(
        product.blocks.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes("F")))), "tile int, cells binary"), "projected")
    # The projected rows keep the mean of the centred ones, zero.
    error = float(np.abs(scatter(projected, n, k) / n - np.eye(k)).max())

    distance = F.aggregate(F.zip_with("embedding", F.array(*[F.lit(s) for s in sums]), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s)),
                           F.lit(0).cast(kind), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    values = projected.mapInArrow(_unpack(k), "row long, values array<double>")
    each = (numbered.select("row", "vec_id", distance.alias("deviation")).join(values, "row")
            .select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(F.array(*[F.lit(float(s)) for s in shares]), F.col("place") + 1).alias("explained"),
                       F.lit(error).alias("identity_error"))
