"""Run a corpus job on a data directory and write the result as a Parquet table."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from starcast.llm import queries
from starcast.session import cluster_session, local_session
from starcast.sources import files

# Maps each job to the directory arguments it accepts in addition to the data directory.
JOBS = {
    queries.repeated_passages: (),
    queries.near_duplicates: (),
    queries.languages: (),
    queries.nearest_vectors: (),
    queries.stored_tokens: ("store_dir", "tokenizer_dir"),
    queries.packed_pieces: ("tokenizer_dir",),
    queries.rule_verdicts: ("ledger_dir",),
    queries.quality_scores: (),
    queries.byte_pair_round_trip: ("tokenizer_dir",),
    queries.personal_data: (),
}

FOLDER_HELP = {
    "store_dir": "new folder in which the token store is kept",
    "ledger_dir": "new folder in which the ledger is kept",
    "tokenizer_dir": "folder of tokenizer files; by default TOKENIZER_DIR",
}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = ArgumentParser(prog="python -m starcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, dir_args in JOBS.items():
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("data", help="folder with the Parquet tables")
        command.add_argument("output", help="new folder for the result")
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for arg_name in dir_args:
            command.add_argument(
                f"--{arg_name.replace('_', '-')}", help=FOLDER_HELP[arg_name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, failing fast if the output path already exists."""
    parser = build_parser()
    options = parser.parse_args(argv)
    spark = local_session(options.local) if options.local else cluster_session()
    if files.exists(spark, options.output):
        parser.error(f"{options.output} exists")
    dir_kwargs = {
        arg_name: getattr(options, arg_name) for arg_name in JOBS[options.job]
    }
    options.job(spark, options.data, **dir_kwargs).write.parquet(options.output)
