"""Predict users' star ratings for businesses."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.boosting import TreeSettings
from starcast.operators.features import TENURE_DATE
from starcast.operators.voting import CONSERVATIVE_RULE, NEAREST_RULE
from starcast.plans import (
    accuracy,
    estimates,
    features,
    ingest,
    lifecycle,
    maintenance,
    model,
    ratings,
    similarity,
)
from starcast.session import cluster_session, local_session
from starcast.sources.inputs import Inputs
from starcast.streaming import ratings as rating_streams
from starcast.streaming import scoring as scoring_streams

JOB_MODULES = (
    model,
    lifecycle,
    estimates,
    similarity,
    features,
    accuracy,
    ingest,
    ratings,
    maintenance,
    rating_streams,
    scoring_streams,
)

MAX_DISPLAY_ROWS = 30


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the functions defined in ``JOB_MODULES`` that take ``(spark, data, ...)``."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    options.command(options)


def _predict(options: Namespace) -> None:
    """Write predicted ratings for the requests to CSV, training a model first if none exists."""
    inputs = _build_inputs(options, options.data, score_requests=options.requests)
    export_args = {"output": options.output, "single_file": options.single_file}
    if options.external_model:
        model.score_with_external_model(
            inputs.spark,
            inputs,
            options.work_dir,
            options.external_model,
            **export_args,
        )
    else:
        model.predict_ratings(
            inputs.spark, inputs, options.work_dir, options.model_dir, **export_args
        )


def _refresh(options: Namespace) -> None:
    """Ingest incremental batches, rescore the requests with an external model, and overwrite the CSV."""
    inputs = _build_inputs(options, options.data, score_requests=options.requests)
    lifecycle.refresh_predictions(
        inputs.spark, inputs, options.work_dir, options.external_model, options.output
    )


def _train(options: Namespace) -> None:
    """Train the model and publish it with its encoders to the model directory."""
    inputs = _build_inputs(options, options.data, score_requests=options.requests)
    regularization = {
        "min_leaf_rows": options.min_leaf_rows,
        "estimate_step": options.estimate_step,
    }
    settings = TreeSettings(
        options.max_depth, options.trees, options.step_size, **regularization
    )
    model.train_rating_model(
        inputs.spark,
        inputs,
        options.work_dir,
        options.model_dir,
        settings,
        options.as_of,
    )


def _estimate(options: Namespace) -> None:
    """Write a table of collaborative filtering estimates for the requests, using only the ratings."""
    inputs = _build_inputs(
        options, None, ratings=options.ratings, score_requests=options.requests
    )
    rule = NEAREST_RULE if options.nearest else CONSERVATIVE_RULE
    estimates.cf_predict(inputs.spark, inputs, options.work_dir, options.output, rule)


def _run(options: Namespace) -> None:
    """Run a job on a data directory and show the result or write it as Parquet."""
    job = jobs()[options.job]
    kwargs = {
        key: value
        for key in ("work_dir", "model_dir", "model_file", "every")
        if (value := vars(options)[key])
    }
    try:
        inspect.signature(job).bind("spark", "data", **kwargs)
    except TypeError as exc:
        raise SystemExit(f"{options.job}: {exc}") from exc
    inputs = _build_inputs(options, options.data)
    result_df = job(inputs.spark, inputs, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


def _list(_: Namespace) -> None:
    """List the available jobs."""
    lines = (
        f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    print("\n".join(lines).replace("``", ""))


def _build_inputs(options: Namespace, folder: str | None, **paths: str) -> Inputs:
    return Inputs(
        _get_session(options),
        folder,
        dict(options.json_key),
        **dict(options.input) | paths,
    )


def _get_session(options: Namespace) -> SparkSession:
    return local_session(options.local) if options.local else cluster_session()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], **positionals: str
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        for arg_name, help_text in positionals.items():
            sub.add_argument(arg_name, help=help_text)
        sub.add_argument(
            "--work-dir", help="folder for tables, quarantines and stream positions"
        )
        sub.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        pairs = {"nargs": 2, "action": "append", "default": []}
        sub.add_argument(
            "--input",
            **pairs,
            metavar=("NAME", "PATH"),
            help="read an input from another place",
        )
        sub.add_argument(
            "--json-key",
            **pairs,
            metavar=("FIELD", "KEY"),
            help="read a profile field from another key",
        )
        return sub

    input_args = {
        "data": "folder with the ratings and profiles",
        "requests": "file of pairs to score",
    }

    predict = add_command(
        "predict",
        _predict,
        **input_args,
        output="folder, or .csv file, for the predictions",
    )
    predict.add_argument(
        "--single-file",
        action="store_true",
        help="write one file into the output folder",
    )
    model_source = predict.add_mutually_exclusive_group()
    model_source.add_argument("--model-dir", help="folder of the saved model")
    model_source.add_argument(
        "--external-model", metavar="FILE", help="score with a model trained elsewhere"
    )

    refresh = add_command(
        "refresh",
        _refresh,
        **input_args,
        output="folder, or .csv file, for the predictions",
    )
    refresh.add_argument(
        "--external-model",
        metavar="FILE",
        help="the model, if it is not the input model_trees",
    )

    train = add_command(
        "train", _train, **input_args, model_dir="folder to publish the model in"
    )
    train.add_argument("--max-depth", type=int, default=TreeSettings.max_depth)
    train.add_argument("--trees", type=int, default=TreeSettings.n_trees)
    train.add_argument("--step-size", type=float, default=TreeSettings.step_size)
    train.add_argument("--min-leaf-rows", type=int, default=TreeSettings.min_leaf_rows)
    train.add_argument(
        "--estimate-step", type=float, default=TreeSettings.estimate_step
    )
    train.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=TENURE_DATE,
        help="last day of users' tenure",
    )

    estimate = add_command(
        "estimate",
        _estimate,
        ratings="file of ratings",
        requests=input_args["requests"],
        output="folder for the table",
    )
    estimate.add_argument(
        "--nearest", action="store_true", help="let the most similar neighbours vote"
    )

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=jobs(), metavar="job", help="a name from the list of jobs"
    )
    run.add_argument("data", help="folder with the inputs")
    run.add_argument("--output", help="new folder for the result")
    run.add_argument("--model-dir", help="folder of the saved model")
    run.add_argument("--model-file", help="file of a model trained elsewhere")
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, for example '1 minute'",
    )

    subparsers.add_parser("jobs", help=_list.__doc__).set_defaults(command=_list)
    return parser
