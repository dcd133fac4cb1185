"""Atomic writes, checkpoints and resumable job runs.

Tables are written to a hidden staging path and then renamed, so an interrupted job never exposes
partial output. Like streaming checkpoints, this requires a file system with atomic directory renames.
This module never deletes data; old runs and replaced tables are left to the cluster's retention policy.
"""

from __future__ import annotations

import json
import logging
import posixpath
import tempfile
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Step = DataFrame | Callable[[], DataFrame]

log = logging.getLogger(__name__)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="optionbook-")).as_uri())
    return sc.getCheckpointDir()


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet so that downstream reads can prune large columns."""
    return Folder(df.sparkSession, get_scratch_dir(df.sparkSession)).publish(
        f"scratch-{uuid.uuid4().hex}", df
    )


class Folder:
    """A directory on the Hadoop file system that the session resolves for its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri = self._fs.makeQualified(self._hadoop_path(str(path))).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self.path(name)))

    def has_file(self, name: str) -> bool:
        return self._fs.isFile(self._hadoop_path(self.path(name)))

    def create(self, name: str) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path(name)))

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self.has("."):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path(self.uri))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def rename(self, name: str, new_name: str) -> None:
        source, target = (
            self._hadoop_path(self.path(entry)) for entry in (name, new_name)
        )
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(
                f"Could not publish {self.path(new_name)}; is another run writing there?"
            )

    def set_aside(self, name: str) -> None:
        """Archive the entry, if it exists, under ``_replaced`` with a timestamp prefix."""
        if self.has(name):
            self.create("_replaced")
            self.rename(name, f"_replaced/{time.time_ns()}-{name}")

    def write_whole(self, name: str, write: Callable[[str], None]) -> None:
        """Create an entry atomically by calling ``write(path)`` on a staging path and renaming the result."""
        staging_name = posixpath.join(posixpath.dirname(name), f"_{uuid.uuid4().hex}")
        write(self.path(staging_name))
        self.rename(staging_name, name)

    def publish(self, name: str, df: DataFrame, replace: bool = False) -> DataFrame:
        """Write a Parquet table atomically and return a DataFrame that reads it.

        With ``replace``, any existing table is archived once the new one is fully written.
        """

        def write(path: str) -> None:
            df.write.parquet(path)
            if replace:
                self.set_aside(name)

        self.write_whole(name, write)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_note(self, name: str, payload: dict) -> None:
        """Create a small JSON file atomically."""

        def write(path: str) -> None:
            with closing(self._fs.create(self._hadoop_path(path))) as stream:
                stream.write(json.dumps(payload, indent=2).encode())

        self.write_whole(name, write)

    def read_note(self, name: str) -> dict:
        with closing(self._fs.open(self._hadoop_path(self.path(name)))) as stream:
            return json.loads(bytes(stream.readAllBytes()))


class JobRun(Folder):
    """The output directory of a job run, which also tracks its progress.

    Each step persists a table or a JSON file. A restarted run reuses the output of completed steps
    instead of recomputing it, so later steps always see the same decisions and fetched prices.
    Resuming with different ``settings`` raises an error.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None, job: str, **settings: object
    ):
        super().__init__(
            spark, out_dir or f"{get_scratch_dir(spark)}/{job}-{uuid.uuid4().hex}"
        )
        self.started = time.monotonic()
        self.step_seconds: dict[str, float] = {}
        if out_dir:
            self._claim(
                {"job": job, **{name: str(value) for name, value in settings.items()}}
            )

    def _claim(self, settings: dict[str, str]) -> None:
        if not self.has("run.json"):
            self.write_note("run.json", settings)
        elif (saved_settings := self.read_note("run.json")) != settings:
            raise ValueError(
                f"{self.uri} belongs to the run {saved_settings}; use a new folder for {settings}"
            )

    def table(self, name: str, step: Step) -> DataFrame:
        """Materialize a step or reuse its saved output. Pass a callable if building the DataFrame triggers Spark jobs."""
        if self.has(name):
            log.info("Reusing %s", self.path(name))
            return self.spark.read.parquet(self.path(name))
        start_time = time.monotonic()
        result = self.publish(name, step if isinstance(step, DataFrame) else step())
        self.step_seconds[name] = time.monotonic() - start_time
        log.info("Wrote %s in %.1f s", self.path(name), self.step_seconds[name])
        return result

    def note(self, name: str, step: Callable[[], dict]) -> None:
        """Run a step that computes metrics or has side effects and save its result as JSON, unless already saved."""
        if not self.has(f"{name}.json"):
            metrics = step()
            self.write_note(f"{name}.json", metrics)
            log.info("%s: %s", name, metrics)

    def tables(self, steps: Mapping[str, Step]) -> list[DataFrame]:
        """Materialize independent steps concurrently and return their results."""
        return run_concurrently(
            self.spark,
            *(partial(self.table, name, step) for name, step in steps.items()),
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
