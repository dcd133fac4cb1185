"""Run a job from the command line: ``python -m optionbook JOB --data DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from optionbook import plans, streaming
from optionbook.session import build_session
from optionbook.sources.providers import live_bars, live_chains, live_quotes

Jobs = dict[str, Callable[..., DataFrame]]

# argparse settings for job parameters that are not plain strings.
_OPTIONS: dict[str, dict] = {
    "business_day": {"type": date.fromisoformat},
    "holdout_from": {"type": date.fromisoformat},
    "run_time": {"type": datetime.fromisoformat, "help": "in market time"},
    "leg_types": {"nargs": "+"},
    "scopes": {"nargs": "+"},
    "steps": {"nargs": "+"},
    "days": {"type": int},
    "k": {"type": int},
    "part_rows": {"type": int},
    "split_bytes": {"type": int, "help": "larger files are read by several tasks"},
    "batch_size": {"type": int},
    "max_batches": {"type": int},
    "poll_seconds": {"type": int, "help": "keep watching at this interval"},
    "files_per_batch": {"type": int},
    "tolerance": {"type": float},
    "min_share": {"type": float},
    "strict": {"action": "store_true"},
    "quote_provider": {
        "type": lambda name: live_quotes(pkgutil.resolve_name(name)),
        "metavar": "MODULE:FUNCTION",
    },
    "bar_provider": {
        "type": lambda name: live_bars(pkgutil.resolve_name(name)),
        "metavar": "MODULE:FUNCTION",
    },
    "chain_provider": {
        "type": lambda name: live_chains(pkgutil.resolve_name(name)),
        "metavar": "MODULE:FUNCTION",
    },
}


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' jobs by name: public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> Jobs:
    """Return all jobs in the ``plans`` and ``streaming`` packages."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return discover_jobs(*modules)


def _build_parser(
    program: str, description: str, jobs: Jobs
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.set_defaults(job=job)
        data_help = "folder of input tables, or catalog:DATABASE; may be repeated"
        subparser.add_argument("--data", required=True, action="append", help=data_help)
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            arg_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(flag, **arg_kwargs, **_OPTIONS.get(param.name, {}))
    return parser


def run_command(
    program: str, description: str, jobs: Jobs, argv: Sequence[str] | None = None
) -> None:
    """Run the job named on the command line. Job parameters after the first two are exposed as options."""
    options = vars(_build_parser(program, description, jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("optionbook").setLevel(logging.INFO)
    job = options.pop("job")
    data_dirs = options.pop("data")
    output_path = options.pop("result")
    result_df = job(
        build_session(), data_dirs[0] if len(data_dirs) == 1 else data_dirs, **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        "optionbook",
        "Spark jobs for stock and option portfolios.",
        get_all_jobs(),
        argv,
    )
