"""Daily return vectors per security and their first principal component.

A series has one entry per date, which bounds its length. It is mean-centred and scaled to unit L2
norm, so the dot product of two series is their Pearson correlation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.risk import MIN_DAYS, filter_valid_changes
from barmill.session import materialize

_EIGEN_TOLERANCE = 1e-11


def change_series(report: DataFrame) -> DataFrame:
    """Build a standardized return ``vector`` per ``isin``, dropping short or constant series.

    Vectors cover every date on which any security has a valid return; gaps count as zero returns.
    """
    returns = materialize(
        filter_valid_changes(report).withColumn("day", F.unix_date("date"))
    )
    calendar = np.sort([row.day for row in returns.select("day").distinct().collect()])

    def standardize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["changes"].flatten()
            row_indices = batch["changes"].value_parent_indices().to_numpy()
            col_indices = np.searchsorted(calendar, entries.field("day").to_numpy())
            values = np.zeros((batch.num_rows, len(calendar)))
            values[row_indices, col_indices] = entries.field("pct").to_numpy()
            has_variance = values.min(axis=1) < values.max(axis=1)
            centred = values[has_variance] - values[has_variance].mean(
                axis=1, keepdims=True
            )
            vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
            isins = batch["isin"].filter(has_variance)
            yield pa.record_batch({"isin": isins, "vector": as_lists(vectors)})

    return materialize(
        returns.groupBy("isin")
        .agg(F.collect_list(F.struct("day", "pct")).alias("changes"))
        .filter(F.size("changes") >= MIN_DAYS)
        .mapInArrow(standardize, "isin string, vector array<double>")
    )


def market_factor_loadings(series: DataFrame, block_size: int = 128) -> DataFrame:
    """Compute each series' loading on the first principal component of the correlation matrix.

    With the series as the rows of Z, that matrix is Z Z' (securities x securities). Z' Z (dates x
    dates) has the same largest eigenvalue, and a loading is the dot product of a series with its
    leading eigenvector. Neither matrix is materialized: each pass over the series multiplies Z' Z
    by up to ``block_size`` vectors, so memory grows only linearly with the number of dates.
    """
    count, days = series.agg(F.count("*"), F.max(F.size("vector"))).first()
    eigenvalue, factor = (
        _leading_eigenpair(series, days, block_size) if count else (0, np.zeros(1))
    )
    explained_share = eigenvalue / max(count, 1)

    @F.arrow_udf("double")
    def loading(vectors: pa.Array) -> pa.Array:
        return pa.array(as_matrix(vectors) @ factor)

    return series.select(
        "isin",
        loading("vector").alias("loading"),
        F.lit(explained_share).alias("explained_share"),
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks == 1 else lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _leading_eigenpair(
    series: DataFrame, days: int, block_size: int
) -> tuple[float, np.ndarray]:
    """Compute the leading eigenpair of Z' Z by block Lanczos, restarting from top Ritz vectors."""
    basis = gram_basis = np.empty((days, 0))
    residuals = np.random.default_rng(0).standard_normal((days, block_size))
    while True:
        new_block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        products, series_sum = _gram_products(series, new_block)
        basis = np.hstack([basis, new_block])
        gram_basis = np.hstack([gram_basis, products])
        evals, evecs = np.linalg.eigh(basis.T @ gram_basis)
        top = np.argsort(-evals)[: 3 * block_size]
        evals = evals[top]
        basis = basis @ evecs[:, top]
        gram_basis = gram_basis @ evecs[:, top]
        residuals = (gram_basis - basis * evals)[:, :block_size]
        if np.linalg.norm(residuals[:, 0]) <= _EIGEN_TOLERANCE * evals[0]:
            return float(evals[0]), basis[:, 0] * np.copysign(
                1.0, series_sum @ basis[:, 0]
            )


def _gram_products(
    series: DataFrame, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return Z' Z times ``block``, and the sum of the series (used to fix the factor's sign)."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (as_matrix(batch["vector"]) for batch in batches if batch.num_rows)
        sums = sum(
            np.column_stack([z.T @ (z @ block), z.sum(axis=0)]) for z in matrices
        )
        if np.ndim(sums):
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = series.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    ).groupBy("cell")
    sums = cells.agg(F.sum("value").alias("value")).toArrow().sort_by("cell")["value"]
    matrix = sums.to_numpy().reshape(len(block), -1)
    return matrix[:, :-1], matrix[:, -1]
