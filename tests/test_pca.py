"""Test PCA against a singular value decomposition of the dense inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from starcast.operators.pca import DIRECT_SOLVER_LIMIT, CounterPca, IndicatorPca
from starcast.runtime import literal_table
from tests import brute_force

OUTPUT_COLUMNS = ["first", "second", "third"]

PARAMETRIZE_PCA_METHODS = pytest.mark.parametrize(
    "direct_limit", [DIRECT_SOLVER_LIMIT, 0], ids=["direct", "iterative"]
)


def project_sets(spark, sets, direct_limit, folder):
    df = literal_table(
        spark, list(enumerate(map(list, sets))), "key int, members array<string>"
    )
    IndicatorPca.fit(df, col("members"), len(OUTPUT_COLUMNS), direct_limit).save(
        spark, f"{folder}/pca"
    )
    pca = IndicatorPca.load(spark, f"{folder}/pca")
    projected_df = (
        pca.project_set(df, "key", col("members"), OUTPUT_COLUMNS)
        .orderBy("key")
        .select(OUTPUT_COLUMNS)
    )
    return pca.spectrum, np.array(projected_df.collect())


def project_values(spark, values, output_columns=OUTPUT_COLUMNS):
    df = literal_table(spark, list(enumerate(values)), "key int, city string")
    pca = IndicatorPca.fit_value(df, "city", len(output_columns))
    return pca.spectrum, np.array(
        pca.project_value(df, "city", output_columns)
        .orderBy("key")
        .select(output_columns)
        .collect()
    )


def project_counters(spark, counters):
    df = literal_table(spark, counters, "x long, y long")
    return np.array(
        CounterPca.fit(df, ["x", "y"], len(OUTPUT_COLUMNS))
        .project(df, OUTPUT_COLUMNS)
        .select(OUTPUT_COLUMNS)
        .collect()
    )


@PARAMETRIZE_PCA_METHODS
def test_indicator_pca_matches_dense_svd(spark, tmp_path, direct_limit):
    rng = np.random.default_rng(3)
    sets = [
        {f"v{value}" for value in rng.zipf(1.6, rng.integers(0, 6)) % 150}
        for _ in range(500)
    ]
    indicators = brute_force.indicators(sets)
    variances, expected = brute_force.principal_components(
        indicators, len(OUTPUT_COLUMNS)
    )
    spectrum, scores = project_sets(spark, sets, direct_limit, tmp_path)
    np.testing.assert_allclose(scores, expected, atol=1e-8)
    np.testing.assert_allclose(spectrum.eigenvalues, variances)
    assert spectrum.total_variance == pytest.approx(
        indicators.var(axis=0, ddof=1).sum()
    )


@PARAMETRIZE_PCA_METHODS
def test_components_beyond_rank_are_zero(spark, tmp_path, direct_limit):
    spectrum, scores = project_sets(
        spark, [{"a", "all"}, {"b", "all"}], direct_limit, tmp_path
    )
    assert spectrum.eigenvalues == [pytest.approx(1), 0, 0]
    assert scores.tolist() == [
        [pytest.approx(0.5**0.5), 0, 0],
        [pytest.approx(-(0.5**0.5)), 0, 0],
    ]


@pytest.mark.parametrize(
    "sets",
    [
        [{f"v{i % 60}"} for i in range(120)] + [set()],
        [{f"v{i % 60}"} for i in range(120)] + [{"capital"}] * 40,
    ],
    ids=["all tied", "tied after the first"],
)
def test_direct_and_iterative_solvers_agree_on_axes_for_repeated_eigenvalues(
    spark, tmp_path, sets
):
    direct_scores, iterative_scores = (
        project_sets(spark, sets, limit, tmp_path / str(limit))[1]
        for limit in (DIRECT_SOLVER_LIMIT, 0)
    )
    for scores in (direct_scores, iterative_scores):
        brute_force.assert_principal(scores, brute_force.indicators(sets))
        assert (scores[:60] == scores[60:120]).all()
    np.testing.assert_allclose(iterative_scores, direct_scores, atol=1e-8)


@pytest.mark.parametrize("n_without", [0, 7])
def test_categorical_pca_from_counts_matches_dense_svd(spark, n_without):
    values = [
        category
        for category, count in zip("ebdac", (400, 31, 30, 5, 1))
        for _ in range(count)
    ] + [None] * n_without
    indicators = brute_force.indicators([{value} - {None} for value in values])
    output_columns = list("uvwxyz")
    variances, expected = brute_force.principal_components(
        indicators, len(output_columns)
    )
    spectrum, scores = project_values(spark, values, output_columns)
    np.testing.assert_allclose(scores, expected, atol=1e-9)
    np.testing.assert_allclose(spectrum.eigenvalues, variances, atol=1e-12)
    assert spectrum.total_variance == pytest.approx(sum(variances))


@pytest.mark.parametrize(
    "values", [[f"v{i % 60}" for i in range(120)], [*"aaabbbccd", None]]
)
def test_categorical_pca_handles_tied_frequencies(spark, values):
    _, scores = project_values(spark, values)
    brute_force.assert_principal(
        scores, brute_force.indicators([{value} - {None} for value in values])
    )


@pytest.mark.parametrize("values", [[], ["a"], ["a", "a"], [None, None]])
def test_zero_variance_categorical_column_projects_to_zero(spark, values):
    spectrum, scores = project_values(spark, values)
    assert spectrum.total_variance == 0 and not scores.any()


def test_iterative_solver_converges_with_one_dominant_and_many_rare_values(
    spark, tmp_path
):
    rare_values = np.random.default_rng(5).integers(0, 200, 600)
    sets = [{"capital"}] * 6000 + [{f"v{value}"} for value in rare_values]
    _, scores = project_sets(spark, sets, 0, tmp_path)
    brute_force.assert_principal(scores, brute_force.indicators(sets))


@pytest.mark.parametrize("sets", [[{"a"}], [set(), set()], [{"a", "b"}] * 3])
def test_zero_variance_sets_project_to_zero(spark, tmp_path, sets):
    spectrum, scores = project_sets(spark, sets, DIRECT_SOLVER_LIMIT, tmp_path)
    assert spectrum.total_variance == 0 and not scores.any()


def test_large_counters_with_low_variance_retain_precision(spark):
    base_counters = [(0, 1), (3, 0), (4, 9), (1, None)]
    _, expected = brute_force.principal_components(
        np.nan_to_num(np.array(base_counters, dtype=float)), len(OUTPUT_COLUMNS)
    )
    np.testing.assert_allclose(
        project_counters(spark, [(10**12 + x, y) for x, y in base_counters]),
        expected,
        atol=1e-9,
    )


def test_collinear_counters_have_one_component(spark):
    scores = project_counters(spark, [(x, 3 * x) for x in (1, 10, 700_001)])
    assert scores[:, 0].all() and not scores[:, 1:].any()


@pytest.mark.parametrize("n_extreme", [1, 2])
def test_outlier_row_does_not_zero_out_components(spark, n_extreme):
    counters = np.random.default_rng(1).poisson([3, 40, 25, 9, 5, 2], (300, 6))
    counters[0, :n_extreme] = 2**31 - 1
    input_columns = list("abcdef")
    output_columns = list("vwxyz")
    df = literal_table(
        spark,
        counters.tolist(),
        ", ".join(f"{column} long" for column in input_columns),
    )
    pca = CounterPca.fit(df, input_columns, len(output_columns))
    left_vectors, singular_values, _ = np.linalg.svd(
        counters - counters.mean(axis=0), full_matrices=False
    )
    np.testing.assert_allclose(
        pca.spectrum.eigenvalues, singular_values[:5] ** 2 / 299, rtol=1e-6
    )
    scores = pca.project(df, output_columns).select(output_columns).collect()
    np.testing.assert_allclose(
        np.abs(scores),
        np.abs(left_vectors * singular_values)[:, :5],
        rtol=1e-6,
        atol=1e-4,
    )


def test_counters_at_int64_limits_do_not_overflow(spark):
    scores = project_counters(
        spark, [(2**63 - 1, 0), (-(2**63), 0), (0, 3), (0, -3)] * 2
    )
    assert np.abs(scores[:4, :2]).round().tolist() == [
        [2.0**63, 0],
        [2.0**63, 0],
        [0, 3],
        [0, 3],
    ]
