"""End-to-end CLI tests, from CSV and JSON Lines inputs to the predictions file."""

from __future__ import annotations

import pytest

from starcast import cli
from starcast.plans import estimates_sql, model
from starcast.sources import versions
from starcast.sources.tables import Table
from tests import folders
from tests.comparing import run_sql


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def data(small, tmp_path):
    return folders.write_text_files(tmp_path / "data", small)


def test_train_and_predict_from_files_matches_table_predictions(
    spark, run, small, data, tmp_path
):
    requests_path = f"{data}/score_requests.csv"
    model_dir = f"{tmp_path}/model"
    output_path = tmp_path / "out.csv"
    run("train", data, requests_path, model_dir, "--trees", 2, "--as-of", "2025-06-01")
    for _ in range(2):
        run("predict", data, requests_path, output_path, "--model-dir", model_dir)
    table_predictions = sorted(
        model.predict_ratings(spark, small, model_dir=model_dir).collect()
    )
    expected_lines = [
        f"{row.user_id},{row.business_id},{row.stars}" for row in table_predictions
    ]
    assert output_path.read_text().splitlines() == [
        "user_id, business_id, stars",
        *expected_lines,
    ]
    (version,) = versions.iter_versions_desc(spark, model_dir)
    saved_model = model.HybridModel.load(spark, version.path)
    assert (
        saved_model.regressor.settings.n_trees,
        saved_model.encoders.users.as_of.year,
    ) == (2, 2025)


def test_estimate_from_ratings_and_requests_files(spark, run, small, data, tmp_path):
    run(
        "estimate",
        f"{data}/ratings.csv",
        f"{data}/score_requests.csv",
        tmp_path / "estimates",
        "--nearest",
    )
    actual = sorted(Table(spark, f"{tmp_path}/estimates").read().collect())
    expected = run_sql(f"{estimates_sql.NEAREST_ESTIMATES} ORDER BY line_no", small)
    assert [row.cf_pred for row in actual] == pytest.approx(
        expected["cf_pred"].to_pylist()
    )


def test_runs_job_by_name(run, small, data, capsys):
    run("run", "validate_inputs", small, "--input", "ratings", f"{data}/ratings.csv")
    assert "rating_superseded" in capsys.readouterr().out


def test_rejects_unsupported_job_option(run, small):
    with pytest.raises(SystemExit, match="every"):
        run("run", "business_means", small, "--every", "1 minute")
