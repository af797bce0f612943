"""CLI entry point for the training-data jobs: `python -m knotwork.llm list` or `run`."""

from knotwork.__main__ import main
from knotwork.jobs.catalog import collect_jobs
from knotwork.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
