"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from cartilha.plans.full_run import STAGES
from cartilha.registry import discover_jobs
from cartilha.session import build_session
from cartilha.sources.workspace import Workspace, publish_to_catalog


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartilha", description="Literacy risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs and what they do")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", help="a name from 'cartilha list'")
    run_parser.add_argument(
        "--source", required=True, help="folder of input tables, or catalog:DATABASE"
    )
    run_parser.add_argument(
        "--output", help="folder for what the job writes, shared with later jobs"
    )
    run_parser.add_argument(
        "--table", help="also store the result as this catalog table"
    )
    run_parser.add_argument(
        "--stage", choices=STAGES, help="run only this stage of the full run"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = discover_jobs()
    if args.command == "list":
        for name, job_fn in jobs.items():
            print(f"{name:33}{inspect.getdoc(job_fn).splitlines()[0]}")
        return

    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'cartilha list'")
    job_fn = jobs[args.job]
    job_params = inspect.signature(job_fn).parameters
    if args.stage and "stage" not in job_params:
        parser.error(f"{args.job} has no stages")
    options = {"output_dir": args.output, "stage": args.stage}

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result_df = job_fn(
        spark, args.source, **{k: v for k, v in options.items() if k in job_params}
    )
    if args.output and "output_dir" not in job_params:
        result_df = Workspace(spark, args.output).write_table(args.job, result_df)
    if args.table:
        print(
            f"Stored {publish_to_catalog(result_df, args.table)} rows as {args.table}"
        )
    if args.show:
        result_df.show(args.show, truncate=40)
