"""Run a corpus job from the command line: ``python -m optionbook.llm JOB --data DIR [options]``."""

from __future__ import annotations

from collections.abc import Sequence

from optionbook.cli import discover_jobs, run_command
from optionbook.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        "optionbook.llm",
        "Spark jobs that prepare text corpora for training.",
        discover_jobs(queries),
        argv,
    )


if __name__ == "__main__":
    main()
