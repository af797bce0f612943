"""The command line: list the jobs, or run one and show or store its result."""

import argparse
import inspect
import json
from collections.abc import Sequence

from knotwork.jobs.catalog import Job, all_jobs
from knotwork.session import get_session


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = jobs or all_jobs()
    if args.command == "list":
        lines = [
            f"{name:30}{inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in jobs.items()
        ]
        print("".join(lines), end="")
        return

    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'knotwork list'")
    job, params = jobs[args.job], dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(params.keys() - accepted_params):
        parser.error(
            f"{args.job} has no parameter {unknown[0]!r}; it takes {accepted_params}"
        )
    result = job(get_session(args.master), args.data_dir, **params)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="knotwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder that holds the input")
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_parse_parameter,
        action="append",
        default=[],
        help="a parameter of the job; the value is JSON, or else plain text",
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result there as Parquet"
    )
    run_parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print otherwise"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
