"""PCA on centred, unscaled inputs: either a few dense count columns or many sparse indicators.

MLlib's PCA doesn't centre when projecting, rejects more components than inputs, leaves the signs ambiguous and
always builds the full covariance matrix, so the moments are aggregated here with Spark SQL instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    max_by,
    monotonically_increasing_id,
    rint,
    signum,
    struct,
)

from starcast.functions.numeric import DECIMALS, quantize, snap_to_zero
from starcast.operators import sparse_eigen
from starcast.operators.exact_eigen import Contrast, SecularRoot, jacobi, one_hot_axes
from starcast.operators.ordering import top_k
from starcast.operators.vocabulary import ENTRIES_SCHEMA, Vocabulary
from starcast.runtime import broadcast_if_small, literal_table, materialize
from starcast.sources import files

# Up to this many indicators, the covariance matrix (at most 32 MB) is collected and decomposed on the driver. Above
# it, an iterative solver finds the same axes without collecting any vocabulary-sized data.
DIRECT_SOLVER_LIMIT = 2000

# Loadings are quantized to multiples of this step. This makes their sums exact, so identical sets of values
# get identical component scores regardless of Spark's summation order.
LOADING_STEP = 2.0**-44


@dataclass(frozen=True)
class Spectrum:
    """Explained variance of the retained components, in descending order, and the total input variance."""

    n_inputs: int
    eigenvalues: list[float]
    total_variance: float


def _dominant_loading_signs(axes: np.ndarray) -> np.ndarray:
    """Return the sign that makes each column's largest-magnitude loading positive. Ties use the first loading."""
    return np.array(
        [
            np.sign(axis[np.abs(axis).round(DECIMALS).argmax()]) if len(axis) else 0.0
            for axis in axes.T
        ]
    )


@dataclass(frozen=True)
class CounterPca:
    """PCA model for a small number of integer columns. Nulls are treated as 0."""

    columns: list[str]
    means: list[float]
    axes: list[list[float]]
    spectrum: Spectrum

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], k: int) -> CounterPca:
        """Fit the top ``k`` components in one pass. Only the exact sums and sums of products are collected."""
        moments = _exact_moment_matrix(df, columns)
        n = moments[0, 0]
        sums = moments[0, 1:]
        products = moments[1:, 1:]
        values, vectors = jacobi(
            n * products - np.outer(sums, sums), max(n * (n - 1), 1)
        )
        n_padding = max(k - len(columns), 0)
        eigenvalues = np.pad(values[::-1][:k], (0, n_padding))
        axes = np.pad(vectors[:, ::-1][:, :k], ((0, 0), (0, n_padding))) * (
            eigenvalues > 0
        )
        spectrum = Spectrum(len(columns), eigenvalues.tolist(), float(values.sum()))
        return cls(
            list(columns),
            (sums / max(n, 1)).tolist(),
            (axes * _dominant_loading_signs(axes)).T.tolist(),
            spectrum,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CounterPca:
        """Load a model written by ``save``."""
        metadata = files.read_json(spark, f"{path}/pca.json")
        return cls(**metadata | {"spectrum": Spectrum(**metadata["spectrum"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the means and axes to a new directory."""
        files.write_json(spark, f"{path}/pca.json", asdict(self))

    def project(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add one score column per component."""
        centred = [
            f"(coalesce({column}, 0) - {mean!r}D)"
            for column, mean in zip(self.columns, self.means)
        ]
        scores = (
            " + ".join(
                f"{value} * {loading!r}D" for value, loading in zip(centred, axis)
            )
            for axis in self.axes
        )
        projected = df.withColumns(
            {name: F.expr(score) for name, score in zip(output_cols, scores)}
        )
        return projected.withColumns({name: snap_to_zero(name) for name in output_cols})


@dataclass(frozen=True)
class IndicatorPca:
    """PCA model for binary indicators, one per distinct string value. Never builds dense rows.

    Attributes:
        axes: The vocabulary entries, each with its ``loadings`` on all components.
        offsets: The projected indicator means, subtracted to centre the scores.
    """

    axes: DataFrame
    n_rows: int
    offsets: list[float]
    spectrum: Spectrum

    @classmethod
    def fit_value(cls, df: DataFrame, column: str, k: int) -> IndicatorPca:
        """Fit the top ``k`` components of a single-valued ``column`` from its value counts.

        Collects at most ``k + 1`` values per distinct count, and n rows have fewer than sqrt(2n) distinct counts.
        """
        vocabulary = Vocabulary.fit(df, column)
        n_rows = df.count()
        top_entries = top_k(vocabulary.entries, ["n"], ["idx"], k + 1, "place").groupBy(
            "n"
        )
        count_groups = top_entries.agg(F.expr("sort_array(collect_list(idx))")).join(
            vocabulary.entries.groupBy("n").count(), "n"
        )
        count_groups = sorted(count_groups.collect(), reverse=True)
        indices_by_count = {count: indices for count, indices, _ in count_groups}
        counts = np.array(list(indices_by_count), np.int64)
        n_values = np.array([group["count"] for group in count_groups], np.int64)
        index_order = np.argsort([indices[0] for indices in indices_by_count.values()])

        def build_loading_expr(axis: Contrast | SecularRoot) -> tuple[str, float]:
            """Return a SQL expression for the axis's loadings over the vocabulary, and its mean row score."""
            if isinstance(axis, SecularRoot):
                weights = counts / (counts - axis.pole - axis.shift)
                scale = float(
                    _dominant_loading_signs(weights[index_order, None])[0]
                    / np.sqrt(n_values @ weights**2)
                )
                mean = float(scale * (n_values * counts) @ weights / n_rows)
                return f"{scale!r}D * n / (n - {axis.pole} - {axis.shift!r}D)", mean
            *preceding, last = indices_by_count[axis.count][: axis.size + 1]
            scale = (1 if axis.size == 1 else -1) / (axis.size * (axis.size + 1)) ** 0.5
            return (
                f"{scale!r}D * (int(idx IN ({', '.join(map(str, preceding))})) - {axis.size} * int(idx = {last}))",
                0.0,
            )

        components = list(islice(one_hot_axes(counts, n_values, n_rows), k))
        divisor = max(n_rows - 1, 1)
        exprs, offsets = zip(
            *map(build_loading_expr, components), *[("0D", 0.0)] * (k - len(components))
        )
        loadings = ", ".join(
            f"rint({expr} / {LOADING_STEP!r}D) * {LOADING_STEP!r}D" for expr in exprs
        )
        eigenvalues = [axis.scatter / divisor for axis in components] + [0.0] * (
            k - len(components)
        )
        total_variance = float(
            n_values * counts @ (1 - counts / max(n_rows, 1)) / divisor
        )
        axes = vocabulary.entries.selectExpr("*", f"array({loadings}) AS loadings")
        return cls(
            axes,
            n_rows,
            list(offsets),
            Spectrum(vocabulary.size, eigenvalues, total_variance),
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        values: Column,
        k: int,
        direct_limit: int = DIRECT_SOLVER_LIMIT,
    ) -> IndicatorPca:
        """Fit the top ``k`` components of ``values``, an array column of distinct, non-null values.

        Scans ``df`` three times. ``direct_limit`` affects cost but not the axes, even when eigenvalues are tied.
        """
        value_sets = df.select(values.alias("members"))
        vocabulary = Vocabulary.fit(value_sets, explode("members"))
        solve = (
            cls._fit_directly
            if vocabulary.size <= direct_limit
            else cls._fit_iteratively
        )
        return solve(value_sets, value_sets.count(), vocabulary, k)

    @classmethod
    def _fit_directly(
        cls, value_sets: DataFrame, n_rows: int, vocabulary: Vocabulary, k: int
    ) -> IndicatorPca:
        seeded_entries = vocabulary.entries.withColumn(
            "seeds", F.expr(sparse_eigen.seeds(range(k)))
        )
        entries = sorted(seeded_entries.collect(), key=lambda entry: entry.idx)
        counts = np.array([entry.n for entry in entries], dtype=float)
        gram = np.diag(counts)
        x, y, pair_counts = (
            column.to_numpy()
            for column in _count_co_occurrences(value_sets, vocabulary)
            .toArrow()
            .columns
        )
        gram[x, y] = gram[y, x] = pair_counts
        covariance = (n_rows * gram - np.outer(counts, counts)) / max(
            n_rows * (n_rows - 1.0), 1
        )
        seeds = np.reshape([entry.seeds for entry in entries], (len(entries), k))
        eigenvalues, axes = sparse_eigen.dense_eigenvectors(covariance, seeds, n_rows)
        axes = (
            np.rint(axes * _dominant_loading_signs(axes) / LOADING_STEP) * LOADING_STEP
        )
        axes_df = literal_table(
            value_sets.sparkSession,
            [
                (*entry[:-1], loadings)
                for entry, loadings in zip(entries, axes.tolist())
            ],
            f"{ENTRIES_SCHEMA}, loadings array<double>",
        )
        spectrum = Spectrum(
            vocabulary.size, eigenvalues.tolist(), float(covariance.trace())
        )
        return cls(axes_df, n_rows, (counts @ axes / max(n_rows, 1)).tolist(), spectrum)

    @classmethod
    def _fit_iteratively(
        cls, value_sets: DataFrame, n_rows: int, vocabulary: Vocabulary, k: int
    ) -> IndicatorPca:
        sets_with_ids = value_sets.withColumn("row", monotonically_increasing_id())
        exploded = materialize(
            sets_with_ids.selectExpr("row", "explode(members) AS value")
        )
        nonzeros = materialize(
            vocabulary.one_hot(exploded, "value").select("row", "idx")
        )
        means = vocabulary.entries.selectExpr("idx", f"n / {n_rows} AS mean")
        eigenvalues, vectors = sparse_eigen.leading_eigenvectors(
            nonzeros, means, n_rows, k
        )
        entries = vocabulary.entries.join(vectors, "idx")
        components = [col("vector")[i] for i in range(k)]
        signs = entries.select(
            [
                signum(max_by(value, struct(quantize(F.abs(value)), -col("idx"))))
                for value in components
            ]
        ).first()
        loadings = [
            rint(loading * sign / LOADING_STEP) * LOADING_STEP
            for loading, sign in zip(components, signs)
        ]
        axes = materialize(
            entries.select("value", "n", "idx", array(loadings).alias("loadings"))
        )
        total_variance, *offsets = axes.selectExpr(
            f"sum(n * (1 - n / {n_rows})) / {max(n_rows - 1, 1)}",
            *(f"sum(n * loadings[{i}]) / {n_rows}" for i in range(k)),
        ).first()
        return cls(
            axes,
            n_rows,
            offsets,
            Spectrum(vocabulary.size, eigenvalues.tolist(), total_variance),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IndicatorPca:
        """Load a model written by ``save``."""
        metadata = files.read_json(spark, f"{path}/_pca.json")
        axes = spark.read.schema(f"{ENTRIES_SCHEMA}, loadings array<double>").parquet(
            path
        )
        return cls(
            axes,
            metadata["n_rows"],
            metadata["offsets"],
            Spectrum(**metadata["spectrum"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary, counts and loadings to a new directory. Means can be derived as ``n / n_rows``."""
        self.axes.write.parquet(path)
        metadata = {
            "n_rows": self.n_rows,
            "offsets": self.offsets,
            "spectrum": asdict(self.spectrum),
        }
        files.write_json(spark, f"{path}/_pca.json", metadata)

    def project_value(
        self, df: DataFrame, column: str, output_cols: Sequence[str]
    ) -> DataFrame:
        """Add component scores for a single-valued ``column``, and an out-of-vocabulary flag ``<column>_unseen``."""
        new_cols = self._centred(
            output_cols, [f"loadings[{i}]" for i in range(len(output_cols))]
        )
        new_cols[f"{column}_unseen"] = F.expr(
            f"{column} IS NOT NULL AND loadings IS NULL"
        )
        return self._with_loadings(df, column).withColumns(new_cols).drop("loadings")

    def project_set(
        self, df: DataFrame, key: str, values: Column, output_cols: Sequence[str]
    ) -> DataFrame:
        """Project each row's array of distinct ``values``, returning ``(key, output_cols..., n_unseen)``."""
        value_loadings = self._with_loadings(
            df.select(key, explode_outer(values).alias("value")), "value"
        )
        sums = value_loadings.groupBy(key).agg(
            *(
                F.expr(f"sum(loadings[{i}]) AS {name}")
                for i, name in enumerate(output_cols)
            ),
            F.expr("int(count(value) - count(loadings)) AS n_unseen"),
        )
        return sums.withColumns(self._centred(output_cols, output_cols))

    def _with_loadings(self, df: DataFrame, column: str) -> DataFrame:
        loadings = self.axes.selectExpr(f"value AS {column}", "loadings")
        return df.join(
            broadcast_if_small(loadings, self.spectrum.n_inputs * len(self.offsets)),
            column,
            "left",
        )

    def _centred(
        self, output_cols: Sequence[str], score_exprs: Sequence[str]
    ) -> dict[str, Column]:
        return {
            name: snap_to_zero(F.expr(f"coalesce({score}, 0) - {offset!r}D"))
            for name, score, offset in zip(output_cols, score_exprs, self.offsets)
        }


def _exact_moment_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix of ``[1, *columns]`` as exact Python integers."""
    vectors = df.selectExpr(f"array(1L, {', '.join(columns)}) AS values")
    left_factors = vectors.selectExpr("posexplode(values) AS (i, x)", "values").filter(
        "x != 0"
    )
    pairs = left_factors.selectExpr("i", "x", "posexplode(values) AS (j, y)").filter(
        "i <= j AND y != 0"
    )
    # Split one factor into 32-bit halves so the sums fit in 38 digits, even over billions of maximum-size counts.
    partial_sums = (
        F.expr(f"sum(CAST(y AS decimal(19, 0)) * ({half}))")
        for half in ("x >> 32", f"x & {(1 << 32) - 1}")
    )
    moments = np.zeros((len(columns) + 1,) * 2, dtype=object)
    for i, j, high, low in pairs.groupBy("i", "j").agg(*partial_sums).collect():
        moments[i, j] = moments[j, i] = (int(high) << 32) + int(low)
    return moments


def _count_co_occurrences(value_sets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return co-occurrence counts ``(x, y, count)`` by value index. The vocabulary size bounds the output size."""
    pairs = value_sets.selectExpr("explode(members) AS x", "members").selectExpr(
        "x", "explode(members) AS y"
    )
    pair_counts = pairs.filter("x < y").groupBy("x", "y").count()
    for side in ("x", "y"):
        pair_counts = (
            vocabulary.one_hot(pair_counts, side)
            .drop(side)
            .withColumnRenamed("idx", side)
        )
    return pair_counts.select("x", "y", "count")
