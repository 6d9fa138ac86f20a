"""Tests for the approximate reports, the holdout split, and the linear blend and latent factor models."""

from __future__ import annotations

import numpy as np
import pytest

from starcast.operators import quality
from starcast.operators.cleaning import PAIR_KEY
from starcast.operators.factors import FactorModel
from starcast.operators.linear import LinearBlend
from starcast.operators.matrix import RatingMatrix
from starcast.plans import estimates, estimates_sql, ingest, ingest_sql, model, ratings
from starcast.sources import versions
from starcast.sources.inputs import Inputs
from starcast.sources.tables import Table
from tests.comparing import assert_same_rows, run_sql


def test_approx_distinct_counts_are_exact_for_small_inputs(spark, messy, unrated):
    assert_same_rows(
        ingest.approx_distinct_ids(spark, messy),
        run_sql(ingest_sql.EXACT_INPUT_SIZES, messy),
    )
    assert ("rating", 0, 0, 0, 0) in ingest.approx_distinct_ids(
        spark, unrated
    ).collect()


def test_approx_sizes_are_within_tolerance_and_ignore_duplicates(spark):
    pairs_df = spark.range(200_000).selectExpr(
        "string(id % 70001) AS user_id", "string(id % 50) AS business_id"
    )
    with_duplicates_df = (
        pairs_df.where("business_id < '3'").union(pairs_df).repartition(3)
    )
    sizes = {
        row.source: row[2:]
        for row in quality.approx_sizes(
            {"once": pairs_df, "again": with_duplicates_df}, "all"
        ).collect()
    }
    assert (
        sizes["once"]
        == sizes["again"]
        == sizes["all"]
        == pytest.approx((70_001, 50, 200_000), rel=0.03)
    )


def test_constant_feature_or_label_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "1e11 / 3 AS same", "if(id % 5 = 3, id, NULL) AS rare", "id % 5 AS y"
    )
    summary = {
        row.feature: row
        for row in quality.feature_summary(df, ["same", "rare"], "y").collect()
    }
    assert (summary["same"].std_value, summary["same"].label_corr) == (0, None)
    assert (summary["rare"].n_missing, summary["rare"].label_corr) == (800, None)


def test_train_and_test_splits_load_as_ratings(spark, messy, tmp_path):
    split_df = ratings.holdout_split(spark, messy, str(tmp_path))
    for side in ("train", "test"):
        split_inputs = Inputs(
            spark,
            ratings=f"{versions.get_current_version(spark, f'{tmp_path}/holdout').path}/{side}",
        )
        expected_df = split_df.where(split_df.side == side).drop("side")
        assert_same_rows(
            ingest.load_ratings(spark, split_inputs).select(expected_df.columns),
            expected_df,
        )


def test_linear_blend_matches_ordinary_least_squares(spark, messy, tmp_path):
    def load_blend_inputs(estimates_query):
        sql = f"""SELECT e.*, average_stars, b.stars AS business_stars FROM ({estimates_query}) e
                  LEFT JOIN user_profiles USING (user_id) LEFT JOIN business_profiles b USING (business_id)"""
        return (
            run_sql(sql, messy).to_pandas().replace(np.inf, np.nan).assign(constant=1.0)
        )

    columns = ["constant", "cf_pred", "average_stars", "business_stars"]
    training_pdf = load_blend_inputs(estimates_sql.LEAVE_ONE_OUT_ESTIMATES)
    requests_pdf = load_blend_inputs(estimates_sql.REQUEST_ESTIMATES)
    means = training_pdf[columns].mean()
    coefficients = np.linalg.lstsq(
        training_pdf[columns].fillna(means), training_pdf.stars
    )[0]
    expected = (
        requests_pdf.sort_values("line_no")[columns].fillna(means) @ coefficients
    ).clip(1, 5)

    predictions = sorted(
        model.linear_stack_predict(spark, messy, str(tmp_path)).collect()
    )
    np.testing.assert_allclose([row.stars for row in predictions], expected, rtol=1e-9)
    saved_blend = LinearBlend.load(
        spark, versions.get_current_version(spark, f"{tmp_path}/linear_blend").path
    )
    np.testing.assert_allclose(
        [saved_blend.intercept, *saved_blend.coefficients.values()],
        coefficients,
        rtol=1e-8,
    )


def test_linear_blend_handles_constant_null_and_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "id", "2 * id AS twice", "0.1D AS same", "double(NULL) AS absent", "1 + id AS y"
    )
    blend = LinearBlend.fit(df, ["id", "twice", "same", "absent"], "y")
    assert [row[0] for row in df.select(blend.score()).collect()] == pytest.approx(
        list(range(1, 51))
    )


def test_factor_model_outperforms_mean_baseline_on_holdout(spark, medium, tmp_path):
    predictions_pdf = estimates.latent_factor_predict(
        spark, medium, str(tmp_path)
    ).toPandas()
    eval_pdf = predictions_pdf.merge(
        run_sql(estimates_sql.with_means(ingest_sql.REQUESTS), medium).to_pandas(),
        on="line_no",
    )
    is_cold_start = eval_pdf.user_mean.isna() | eval_pdf.business_mean.isna()
    assert ((eval_pdf.basis == "baseline") == is_cold_start).all() and (
        eval_pdf.stars == eval_pdf.baseline
    )[is_cold_start].all()
    assert eval_pdf.stars.between(1, 5).all()
    np.testing.assert_allclose(
        eval_pdf.baseline,
        eval_pdf.business_mean.fillna(eval_pdf.user_mean).fillna(3.75),
    )
    assert ((eval_pdf.stars - eval_pdf.true_stars) ** 2).mean() < 0.9 * (
        (eval_pdf.baseline - eval_pdf.true_stars) ** 2
    ).mean()
    for entity in ("user", "business"):
        assert (
            len(
                Table(spark, f"{tmp_path}/{entity}_factors")
                .read()
                .first()[f"{entity}_factors"]
            )
            == 10
        )


def test_factor_model_does_not_overfit_noise_on_popular_business(spark):
    noise_df = spark.range(20_000).selectExpr(
        "string(id) AS user_id",
        "'hot' AS business_id",
        "int(1 + pmod(xxhash64(id), 5)) AS stars",
    )
    predictions_df = FactorModel.fit(RatingMatrix.of(noise_df), rank=2).predict(
        noise_df.drop("stars")
    )
    assert predictions_df.selectExpr("stddev(stars)").first()[0] < 0.5
