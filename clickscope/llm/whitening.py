"""Whitened embeddings: vectors turned to their main components and scaled to unit variance.

Vectors are first rounded down to a grid, so that near equal ones coincide.
The components are fitted on every distinct grid vector once, so copies
don't weigh in. Tasks add up sums and centred products; the driver gets no
more than one matrix with a row and a column per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.eigenvectors import symmetric_eigenvectors
from clickscope.llm.tables import read_table, saved

STEPS = 256
COMPONENTS = 4


def grid_vectors(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """vec_id and ``x``: each entry of ``embedding`` as the number of ``steps`` to one below it.

    Vectors that are null or hold a null or non-finite entry are left out,
    and so are those of another length than most.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    sound = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite)
    lengths = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (lengths.n if lengths else -1)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x")
    )


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_up(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrices that ``measure`` makes of the rows of ``points`` (x), some thousand rows at a time.

    Each task sums its own first; ``kind`` is the SQL type of the entries.
    """
    schema = f"place int, entries array<{kind}>"

    def emit(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            yield pa.RecordBatch.from_pydict({"place": pa.array(list(totals), pa.int32()), "entries": list(totals.values())})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_rows(batch.column("x"))) for batch in batches if batch.num_rows)
        return emit(dict(enumerate(total)) if np.ndim(total) else {})

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, entries in zip(batch.column("place").to_pylist(), _rows(batch.column("entries")) if batch.num_rows else [], strict=True):
                totals[place] = totals[place] + entries if place in totals else entries
        return emit(totals)

    found = points.select("x").mapInArrow(partial, schema).repartition("place").mapInArrow(complete, schema).collect()
    return np.array([r.entries for r in sorted(found, key=lambda r: r.place)])


def covariance(points: DataFrame, count: int, measure: Callable[[np.ndarray], np.ndarray], mean: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``count``) of what ``measure`` makes of the rows, centred before it is multiplied."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = measure(x) - mean
        return centred.T @ centred

    return add_up(points, products, "double") / count


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Each usable vector of ``vectors`` (vec_id, embedding) on the first ``components`` components, one row for each.

    Returns vec_id, component (from 1), n (distinct grid vectors),
    deviation (n squared times the grid vector's squared distance from
    their mean, exact; null beyond the range of a long), whitened,
    explained (the component's share of the variance) and identity_error
    (how far the whitened covariance is from the identity at most). A
    component without variance has a null ``whitened``; shorter vectors
    have fewer components, and a table without usable vectors no rows.
    Repeated ids keep their rows.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rounds = saved(spark, "whitening")
    grid = rounds.save(grid_vectors(vectors, steps))
    fit = rounds.save(grid.select("x").distinct())
    sums = add_up(fit, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None, :], "long")
    if not sums.size or sums.shape[1] == 1:
        return spark.createDataFrame([], schema)
    n, total = int(sums[0, 0]), sums[0, 1:]
    mean = total / n
    spread = covariance(fit, n, lambda x: x, mean)
    variances, directions = symmetric_eigenvectors(spread)
    shown = variances[:components]
    varied = shown > variances[0] * len(mean) * np.finfo(float).eps
    scaled = directions[:, : len(shown)] * np.where(varied, 1 / np.sqrt(np.where(varied, shown, 1.0)), 0.0)
    explained = shown / max(np.trace(spread), np.finfo(float).tiny)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ scaled

    centre = add_up(fit, lambda x: project(x).sum(axis=0)[None, :], "double")[0] / n
    error = float(np.abs(covariance(fit, n, project, centre) - np.diag(varied.astype(float))).max())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(shown)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch.column("x"))
            # Longs wrap around, so a sum that fits is right whatever came before it.
            deviation = ((n * x - total) ** 2).sum(axis=1)
            too_large = ((n * x.astype(float) - total) ** 2).sum(axis=1) >= 2.0**63
            rows = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), k)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, n)),
                    pa.array(np.repeat(deviation, k), mask=np.repeat(too_large, k)),
                    pa.array(project(x).ravel(), mask=np.tile(~varied, rows)),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return grid.mapInArrow(describe, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four main components, with unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
