"""Batched provider requests, with each batch persisted by the task that completes it.

Spark commits a task's output only if the whole task succeeds, so a retry would repeat every vendor request in its
partition. To avoid this, requests are assigned to batches once, and a task writes each batch's responses to a
separate file as soon as the batch completes. Retried tasks and restarted runs skip batches whose file already
exists, so at most a task's in-flight batch is requested again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from optionbook.operators.keyed import look_up, with_row_number
from optionbook.session import register_pickle_by_value
from optionbook.sources.storage import Folder, JobRun, checkpoint_df
from optionbook.sources.tables import nullify_non_finite
from optionbook.sources.task_files import resolve_filesystem, whole_file

register_pickle_by_value(__name__)

Provider = Callable[[DataFrame], DataFrame]
Batches = Iterator[pa.RecordBatch]

BATCH_SIZE = 50

_REQUEST_METADATA_SCHEMA = "request_no bigint, is_answer boolean"


@dataclass(frozen=True)
class RequestKind:
    """A request type's key columns and response schema. The response schema includes the key columns."""

    name: str
    keys: tuple[str, ...]
    answer: str


@dataclass(frozen=True)
class LiveProvider:
    """A provider that calls ``ask(request)`` on executors to get the response rows, excluding the key columns.

    ``max_parallel`` caps the number of concurrent requests, and ``per_second`` limits the request
    rate across all tasks.
    """

    kind: RequestKind
    ask: Callable[[dict], list[dict]]
    max_parallel: int | None = None
    per_second: float | None = None

    def __call__(self, requests: DataFrame, folder: str | None = None) -> DataFrame:
        """Fetch all responses. A later call with the same ``folder`` resumes from the batches stored there."""
        spark = requests.sparkSession
        fetch = BatchedFetch(
            spark,
            folder or JobRun(spark, None, "answers").uri,
            self.kind,
            lambda: requests,
        )
        fetch.ask(self)
        return fetch.answers


def _group_by_batch(rows: Batches) -> Iterator[tuple[int, Batches]]:
    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for record_batch in rows:
            offset = 0
            for batch_no, group in groupby(record_batch["batch"].to_pylist()):
                size = sum(1 for _ in group)
                yield batch_no, record_batch.slice(offset, size)
                offset += size

    return (
        (batch_no, map(itemgetter(1), group))
        for batch_no, group in groupby(iter_slices(), itemgetter(0))
    )


def _make_batch_fetcher(
    provider: LiveProvider, schema: pa.Schema, tasks: int
) -> Callable[[Batches, Callable], Batches]:
    send_request, min_interval, next_request_at = (
        provider.ask,
        tasks / provider.per_second if provider.per_second else 0,
        0.0,
    )

    def fetch_batch(requests: Batches, note_call: Callable[[int], None]) -> Batches:
        nonlocal next_request_at
        rows = []
        for request in (request for chunk in requests for request in chunk.to_pylist()):
            time.sleep(max(next_request_at - time.monotonic(), 0))
            next_request_at = time.monotonic() + min_interval
            note_call(request["request_no"])
            rows += [
                request | row | {"is_answer": True} for row in send_request(request)
            ] or [request]
        yield pa.RecordBatch.from_pylist(rows, schema)

    return fetch_batch


def _record_calls(answers: Batches, note_call: Callable[[int], None]) -> Batches:
    logged_requests = set()
    for chunk in answers:
        for request_no in (
            set(chunk["request_no"].unique().to_pylist()) - logged_requests
        ):
            note_call(request_no)
            logged_requests.add(request_no)
        yield chunk


def _store_batches(
    rows: DataFrame,
    root: str,
    tasks: int,
    answer: Callable[[Batches, Callable], Batches],
) -> None:
    def write_partition(record_batches: Batches) -> Batches:
        file_system, base_path = resolve_filesystem(root)
        for batch_no, chunks in _group_by_batch(record_batches):
            batch_path = f"answers/{batch_no}.parquet"
            log_path = f"{base_path}/calls/{batch_no}-{uuid.uuid4().hex}.csv"
            if file_system.get_file_info(f"{base_path}/{batch_path}").is_file:
                continue
            with whole_file(
                f"{root}/{batch_path}"
            ) as file, file_system.open_output_stream(log_path) as log:
                responses = answer(
                    chunks, lambda request_no: log.write(b"%d\n" % request_no)
                )
                first_chunk = next(responses)
                with pq.ParquetWriter(file, first_chunk.schema) as writer:
                    for chunk in chain([first_chunk], responses):
                        writer.write_batch(chunk)
        yield from ()

    partitioned_df = rows.repartitionById(
        tasks, expr(f"int(batch % {tasks})")
    ).sortWithinPartitions("batch", "request_no")
    partitioned_df.mapInArrow(write_partition, "batch bigint").write.format(
        "noop"
    ).mode("append").save()


class BatchedFetch:
    """A resumable fetch for one request kind that persists its requests, responses and call log in a folder.

    ``requests`` returns the distinct requests. It and ``batch_size`` apply only when the folder is initialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kind: RequestKind,
        requests: Callable[[], DataFrame],
        batch_size: int = BATCH_SIZE,
    ):
        if batch_size < 1:
            raise ValueError("A batch must have room for a request")
        self._folder = Folder(spark, folder)
        self._kind = kind
        self._schema = StructType.fromDDL(f"{_REQUEST_METADATA_SCHEMA}, {kind.answer}")
        if not self._folder.has("requests"):
            numbered_df = with_row_number(
                checkpoint_df(requests()), "request_no", [], kind.keys
            )
            for name in ("answers", "calls"):
                self._folder.create(name)
            self._folder.publish(
                "requests",
                numbered_df.selectExpr(
                    "*", f"(request_no - 1) div {batch_size} AS batch"
                ),
            )
        self.requests = spark.read.parquet(self._folder.path("requests"))

    @property
    def answers(self) -> DataFrame:
        """The responses from all batches completed so far."""
        return nullify_non_finite(
            self._stored().where("is_answer").drop("request_no", "is_answer")
        )

    @property
    def progress(self) -> DataFrame:
        """Each request with its current completion flag (``is_stored``) and attempt count (``times_requested``)."""
        calls_df = self._folder.spark.read.schema("request_no bigint").csv(
            self._folder.path("calls")
        )
        events_df = (
            self._stored()
            .selectExpr("request_no", "false AS is_call")
            .union(calls_df.selectExpr("*", "true"))
        )
        status_df = events_df.groupBy("request_no").agg(
            expr("bool_or(NOT is_call) AS is_stored"),
            expr("int(count_if(is_call)) AS times_requested"),
        )
        return self.requests.join(status_df, "request_no", "left").fillna(
            {"is_stored": False, "times_requested": 0}
        )

    def ask(self, provider: Provider, max_batches: int | None = None) -> bool:
        """Fetch all pending batches, or only the first ``max_batches``. Return True if none remain."""
        pending_df = checkpoint_df(
            self.requests.join(self._stored(), "request_no", "left_anti")
        )
        pending_batches_df = pending_df.select("batch").distinct()
        num_pending = num_to_fetch = pending_batches_df.count()
        if max_batches is not None and max_batches < num_pending:
            selected_df = with_row_number(
                pending_batches_df, "place", [], ["batch"]
            ).where(col("place") <= max_batches)
            pending_df = checkpoint_df(
                pending_df.join(selected_df, "batch", "left_semi")
            )
            num_to_fetch = max_batches
        if num_to_fetch > 0:
            self._ask(provider, pending_df, num_to_fetch)
        return num_to_fetch == num_pending

    def _ask(self, provider: Provider, requests: DataFrame, num_batches: int) -> None:
        parallelism = self._folder.spark.sparkContext.defaultParallelism
        keys = list(self._kind.keys)
        if isinstance(provider, LiveProvider):
            num_tasks = min(provider.max_parallel or parallelism, num_batches)
            _store_batches(
                requests,
                self._folder.uri,
                num_tasks,
                _make_batch_fetcher(provider, to_arrow_schema(self._schema), num_tasks),
            )
            return
        request_ids_df = requests.select(*keys, "request_no", "batch")
        responses_df = look_up(
            provider(requests.drop("request_no", "batch")),
            request_ids_df,
            keys,
            "inner",
        )
        combined_df = responses_df.withColumn("is_answer", lit(True)).unionByName(
            request_ids_df, allowMissingColumns=True
        )
        typed_df = combined_df.select(
            "batch", *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        _store_batches(
            typed_df, self._folder.uri, min(parallelism, num_batches), _record_calls
        )

    def _stored(self) -> DataFrame:
        """Read the stored batches. Every completed request has at least one row, even if its response was empty."""
        return self._folder.spark.read.schema(self._schema).parquet(
            self._folder.path("answers")
        )
