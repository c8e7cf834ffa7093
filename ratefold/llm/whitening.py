"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Raw embeddings are anisotropic: their mean and a few directions dominate every distance. Fitting
takes two passes and never shuffles the vectors: the first computes the mean, and in the second each
task sums the outer products of its centred vectors. Only the resulting scatter matrix is collected
to the driver, where `eigen` decomposes it. Applying the model takes one more pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm import ragged
from ratefold.llm.eigen import compute_eigenpairs
from ratefold.llm.rows import Columns, annotate, share
from ratefold.sources.stored import StoredTable

# Below this fraction of a dimension's variance, values are within scatter matrix rounding error.
RANK_TOLERANCE = 1e-11
# Per-task matrices are pre-aggregated in groups of this size, so no reducer has to sum them all.
TASKS_PER_PARTIAL_SUM = 1024


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `n` vectors, with one principal axis per column of `components`.

    `eigenvalues` are the population variances (divisor `n`) along those axes. The mean is
    `origin + shift`, stored in two parts to avoid losing precision for vectors far from zero.
    """

    n: int
    origin: np.ndarray
    shift: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.total_variance

    def project(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the whitened vectors and the input vectors' squared distances from the mean."""
        centred = (
            _to_padded_matrix(vectors, len(self.origin)) - self.origin - self.shift
        )
        return centred @ self.components / np.sqrt(self.eigenvalues), np.vecdot(
            centred, centred
        )

    def save(self, spark: SparkSession, path: str) -> int:
        """Atomically save the model as a new version at `path` and return the version number.

        Earlier versions are retained. Whitened vectors are only comparable under the same model,
        so later batches must reuse it.
        """
        n_dims, width = self.components.shape
        loadings = pa.ListArray.from_arrays(
            np.arange(n_dims + 1) * width, self.components.ravel()
        )
        means = {
            "dimension": np.arange(n_dims),
            "origin": self.origin,
            "shift": self.shift,
        }
        table = StoredTable(spark, path)
        table.replace(
            spark.createDataFrame(pa.table(means | {"loadings": loadings})),
            n=self.n,
            eigenvalues=self.eigenvalues.tolist(),
            total_variance=self.total_variance,
        )
        return table.manifest().version

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "Whitening":
        """Load the given or latest version written by `save`. The round trip is bit-exact."""
        table = StoredTable(spark, path)
        manifest = table.manifest(version)
        rows = table.read(manifest.version).toArrow()
        props = manifest.properties
        rows = rows.sort_by("dimension")
        eigenvalues = np.array(props["eigenvalues"])
        components = _to_padded_matrix(
            rows["loadings"].combine_chunks(), len(eigenvalues)
        )
        origin = rows["origin"].to_numpy()
        shift = rows["shift"].to_numpy()
        return cls(
            props["n"], origin, shift, eigenvalues, components, props["total_variance"]
        )


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    elements = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    # Unlike a lambda, array_contains supports codegen. With no match, a null element yields null.
    nan, inf, neg_inf = (
        F.array_contains(elements, value) for value in (np.nan, np.inf, -np.inf)
    )
    return F.coalesce(~(nan | inf | neg_inf), F.lit(False))


def quantize_vector(vector: Column | str, steps_per_unit: int) -> Column:
    """Floor a vector to integer steps, so that duplicates differing only by noise compare equal."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps_per_unit))


def fit_whitening(
    df: DataFrame,
    n_components: int | None = None,
    vector_col: str = "embedding",
    max_dimensions: int = 4096,
) -> Whitening:
    """Fit the top `n_components` principal axes (default: all) on the finite vectors in `df`.

    Vectors that fail `is_finite_vector` are skipped. Duplicates are each counted, so deduplicate
    first to count them once. Vectors are zero-padded to the longest length. Zero-variance
    directions are dropped, so there may be fewer components than requested, and none for empty
    input or a single vector. Repeated eigenvalues get an arbitrary orthonormal eigenspace basis.

    The driver and each task hold a d x d matrix, where d is the vector length, so vectors longer
    than `max_dimensions` are rejected. This memory use does not depend on the row count.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be positive")
    vectors = df.where(is_finite_vector(vector_col)).select(
        F.col(vector_col).alias("vector")
    )
    origin = _compute_dimension_means(vectors, max_dimensions)
    n, shift, scatter = _compute_moments(vectors, origin)
    eigenvalues, axes = compute_eigenpairs(
        scatter, RANK_TOLERANCE * (scatter.diagonal() + n * shift**2)
    )
    top_k, divisor = slice(n_components), max(n, 1)
    total_var = float(scatter.trace()) / divisor
    return Whitening(
        n, origin, shift, eigenvalues[top_k] / divisor, axes[:, top_k].copy(), total_var
    )


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add `whitened`, one value per component, and the `squared_distance` from the model's mean.

    Both are null for vectors that fail `is_finite_vector`. Vectors are zero-padded or truncated to
    the fitted length. Duplicate rows are preserved, empty input gives empty output, and existing
    columns with those two names are overwritten.
    """
    broadcast_model = share(df.sparkSession, model)

    def project(vectors: pa.Array) -> Columns:
        whitened, distances = broadcast_model.value.project(vectors)
        return {
            "whitened": _to_list_array(whitened, missing=vectors.is_null()),
            "squared_distance": pc.if_else(vectors.is_valid(), distances, None),
        }

    finite_vector = F.when(is_finite_vector(vector_col), F.col(vector_col))
    return annotate(
        df, "whitened array<double>, squared_distance double", project, finite_vector
    )


def identity_error(
    df: DataFrame, model: Whitening, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training data, and distribution drift on other data.
    Returns 0 if the model has no components.
    """
    whitened = whiten(df.select(vector_col), model, vector_col).selectExpr(
        "whitened AS vector"
    )
    n, _, scatter = _compute_moments(
        whitened.dropna(), np.zeros(len(model.eigenvalues))
    )
    return float(np.abs(scatter / max(n, 1) - np.eye(len(scatter))).max(initial=0))


def _compute_dimension_means(vectors: DataFrame, max_dimensions: int) -> np.ndarray:
    exploded = vectors.selectExpr("posexplode(vector) AS (place, entry)")
    means = exploded.groupBy("place").agg(F.avg(F.col("entry").cast("double")))
    mean_rows = means.orderBy("place").limit(max_dimensions + 1).collect()
    if len(mean_rows) > max_dimensions:
        raise ValueError(
            f"A vector is longer than max_dimensions, which is {max_dimensions}"
        )
    return np.array([mean for _, mean in mean_rows], np.float64)


def _compute_moments(
    vectors: DataFrame, origin: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, the mean's offset from `origin`, and the scatter matrix about the mean.

    `origin` should be close to the mean. Each centred vector is augmented with a trailing 1, so a
    single matrix product also yields the count and the sum.
    """
    size = len(origin) + 1

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            augmented = _to_padded_matrix(batch["vector"], size) - np.append(origin, -1)
            gram += augmented.T @ augmented
        if gram[-1, -1]:
            indices = np.arange(size)
            triangle = pa.array(gram[np.tril_indices(size)])
            lower_rows = pa.ListArray.from_arrays(
                ragged.lengths_to_bounds(indices + 1), triangle
            )
            yield pa.record_batch({"i": indices, "products": lower_rows})

    gram_entries = (
        vectors.mapInArrow(sum_outer_products, "i bigint, products array<double>")
        .withColumn("lot", F.expr(f"spark_partition_id() div {TASKS_PER_PARTIAL_SUM}"))
        .repartition("lot", "i")
        .selectExpr("lot", "i", "posexplode(products) AS (j, total)")
        .groupBy("lot", "i", "j")
        .agg(F.sum("total").alias("total"))
        .groupBy("i", "j")
        .agg(F.sum("total"))
    )
    i, j, totals = (column.to_numpy() for column in gram_entries.toArrow().columns)
    gram = np.zeros((size, size))
    gram[i, j] = gram[j, i] = totals
    n = round(gram[-1, -1])
    shift = gram[-1, :-1] / max(n, 1)
    return n, shift, gram[:-1, :-1] - n * np.outer(shift, shift)


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded or truncated to `width`."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    if lengths.max(initial=0) > width:
        vectors = pc.list_slice(vectors, 0, width) if width else vectors[:0]
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


def _to_list_array(matrix: np.ndarray, missing: pa.Array) -> pa.Array:
    is_valid = ~missing.to_numpy(zero_copy_only=False)
    offsets = ragged.lengths_to_bounds(is_valid * matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix[is_valid].ravel(), mask=missing)
