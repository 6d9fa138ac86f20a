"""A small, interpretable least-squares model for blending predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from starcast.functions.numeric import EPSILON, finite_or_null
from starcast.functions.stars import DEFAULT_STARS
from starcast.runtime import materialize_measured
from starcast.sources import files

# Features that are collinear within this tolerance share their coefficient.
COLLINEARITY = 1e-12


@dataclass(frozen=True)
class LinearBlend:
    """Linear model with an intercept and one coefficient per feature. Null or non-finite values are mean-imputed."""

    intercept: float
    coefficients: dict[str, float]
    means: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str], label: str) -> LinearBlend:
        """Fit ordinary least squares from the covariance matrix. Handles constant and collinear features."""
        columns = [*features, label]
        training_df, means = materialize_measured(
            rows.select([finite_or_null(name).alias(name) for name in columns]),
            **{
                name: expr(f"coalesce(avg({name}), {DEFAULT_STARS}D)")
                for name in columns
            },
        )
        centered = {name: f"coalesce({name} - {means[name]!r}D, 0)" for name in columns}
        cov_exprs = (
            f"coalesce(avg({centered[x]} * {centered[y]}), 0)"
            for x in features
            for y in columns
        )
        covariances = np.reshape(
            training_df.selectExpr(*cov_exprs).first(), (len(features), len(columns))
        )
        stddevs = np.sqrt(np.diag(covariances))
        scale = np.divide(
            1, stddevs, out=np.zeros_like(stddevs), where=stddevs > EPSILON
        )
        correlations = covariances[:, :-1] * np.outer(scale, scale)
        coefs = (
            scale
            * np.linalg.lstsq(
                correlations, covariances[:, -1] * scale, rcond=COLLINEARITY
            )[0]
        )
        intercept = means[label] - float(coefs @ [means[name] for name in features])
        return cls(
            intercept,
            dict(zip(features, coefs.tolist())),
            {name: means[name] for name in features},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearBlend:
        """Load a model written by ``save``."""
        return cls(**files.read_json(spark, f"{path}/blend.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the intercept, coefficients and imputation means to a new directory."""
        files.write_json(spark, f"{path}/blend.json", asdict(self))

    def score(self) -> Column:
        """Return a column expression for the unclamped blended prediction."""
        terms = (
            coalesce(finite_or_null(name), lit(self.means[name])) * coefficient
            for name, coefficient in self.coefficients.items()
        )
        return sum(terms, lit(self.intercept))
