"""Command-line entry point: `python -m fitloom JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Sequence

from fitloom.plans import get_all_jobs
from fitloom.session import build_session
from fitloom.sources.outputs import OutputFolder


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser(jobs: dict) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="fitloom",
        description="Run a job and publish its main result under the job's name.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="folder for the results")
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit provides it"
    )
    parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def run(argv: Sequence[str] | None = None, jobs: dict | None = None) -> str:
    """Run the job specified in `argv` and return the path of its main output."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, params = jobs[args.job], dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := params.keys() - accepted_params:
        parser.error(
            f"{args.job} has no parameter {', '.join(sorted(unknown_params))}; it takes {accepted_params}"
        )
    if "output_dir" in accepted_params:
        params["output_dir"] = args.output
    spark = build_session(f"fitloom {args.job}", args.master)
    result_df = job(spark, args.data, **params)
    return OutputFolder(spark, args.output).publish(args.job, result_df.write.parquet)


def main() -> None:
    print(run())


if __name__ == "__main__":
    main()
