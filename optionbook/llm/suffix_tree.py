"""Language-model scoring with a word-level probabilistic suffix tree.

A text is tokenized into ASCII-lowercased words plus an end token, which also serves as the context of the
first word. Each tree node is a context of preceding tokens, and its parent is that context without its oldest
token. The root is a unigram model with add-one smoothing. Every other node discounts its counts and assigns the
freed probability mass to its parent's distribution. Each token is scored using its longest context in the tree.

The tree grows with the corpus, so it is kept in a DataFrame, as are the next-word counts of each context. The
counts are sharded by next word; see ``tree_shards``. All contexts of a token end with the same word, so hot words
are salted by the preceding word to spread them across several shards.

Nearly every shard needs the most frequent nodes, so up to ``COMMON_NODES`` of them are shared with all tasks and
dictionary-encoded. Other nodes are sent only to the shards that need them. Results do not depend on how a node
is distributed. Words, contexts and documents are identified by hashes of at least 62 bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from optionbook.llm import frames
from optionbook.llm.arrays import (
    Batches,
    find,
    list_array,
    lengths_to_segment_ids,
    run_offsets,
    split_words,
    slice_by_text_size,
    to_utf8_bytes,
)
from optionbook.llm.documents import select_keyed_texts, count_text_bytes
from optionbook.llm.frames import eager_shuffle_cleanup, stored, materialize_with_metric
from optionbook.llm.key_filter import BloomFilter, build_bloom_filter
from optionbook.llm.score_requests import (
    POSITION_BITS,
    ScoreRequests,
    sum_response_blocks,
    build_response_blocks,
)
from optionbook.llm.shared_arrays import shared
from optionbook.llm.tree_shards import (
    END,
    ROOT,
    HotWords,
    Nodes,
    Shard,
    SmoothingParams,
    extended,
)
from optionbook.llm.word_routes import (
    BLOCK_SCHEMA,
    RoutedBlocks,
    ShuffleStage,
    blocks_to_batch,
    group_blocks_by_shard,
    relayed,
    route,
    current_partition_id,
)
from optionbook.llm.word_shards import (
    NO_CODEBOOK,
    Block,
    Codebook,
    ContextCounts,
    WordCounts,
    merge_context_blocks,
    factorize_contexts,
    compress_columns,
    unpack,
)
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_TOKENS = 3_000_000
SLICE_BYTES = 4 << 20
SCORING_TASK_BYTES = 48 << 20
COMMON_NODES = 1 << 21

_BYTES_PER_TOKEN = 7
_CACHED_BYTES = 1 << 18
_HOT_WORDS_PER_SHARD = 4
_GAIN_UNIT = 2.0**-20

# Sort keys that order a shard task's input: counts by depth, then rare nodes, then any requests.
_NODES, _REQUESTS = 1 << 20, 1 << 21


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: all non-root candidate ``nodes``, ``counts`` blocks for every depth, and token counts per shard.

    Nodes have the columns of ``tree_shards.Nodes``. When ``is_common`` is false, ``holders`` lists the shards that
    the node must be sent to.
    """

    nodes: DataFrame
    counts: DataFrame
    smoothing: SmoothingParams
    shard_tokens: np.ndarray

    @property
    def tree(self) -> DataFrame:
        return self.nodes.filter("is_retained")

    @property
    def train_tokens(self) -> int:
        return int(self.smoothing.common.total[0])


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a batch and return a flat array of token hashes and the token count of each text."""
    tokens, lengths = [], []
    for chunk in slice_by_text_size([batch], _CACHED_BYTES):
        words = split_words(to_utf8_bytes(chunk["text"]))
        tokens.append(
            np.insert(
                (words.hashes() >> np.uint64(1)).view(np.int64) | 1,
                words.offsets[1:],
                END,
            )
        )
        lengths.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def _hash_contexts(tokens: np.ndarray, depth: int) -> list[np.ndarray]:
    """Hash each token's context at depths 1 to ``depth``. A context that crosses a text boundary is never a node."""
    contexts = [np.roll(tokens, 1)]
    while len(contexts) < depth:
        contexts.append(np.roll(extended(contexts[-1], tokens), 1))
    return contexts[:depth]


def _build_context_filter(nodes: DataFrame, n_nodes: int) -> BloomFilter:
    return BloomFilter(
        shared(
            nodes.sparkSession,
            *build_bloom_filter(nodes.select("context"), n_nodes, frames.FILTER_WORDS),
        )
    )


def _partition_counts(
    counts: ContextCounts | ScoreRequests, stage: ShuffleStage, codebook: Codebook
) -> RoutedBlocks:
    codebook_indices = find(codebook.hashes, counts.contexts).astype(np.int32)
    return (
        (task, part.packed(codebook, codebook_indices))
        for task, part in stage.deal(counts)
    )


def _merge_count_blocks(
    blocks: DataFrame, stages: list[ShuffleStage], codebook: Codebook
) -> DataFrame:
    """Merge count blocks, already partitioned for the first shuffle stage, into one block per shard."""

    def merge(batches: Batches) -> Batches:
        for shard, shard_blocks in group_blocks_by_shard(batches):
            yield blocks_to_batch(
                [(shard, merge_context_blocks(shard_blocks, codebook).packed(codebook))]
            )

    blocks = relayed(
        blocks,
        stages,
        lambda group, stage: _partition_counts(
            merge_context_blocks(group, codebook), stage, codebook
        ),
    )
    return stored(
        stages[-1]
        .deliver(blocks)
        .sortWithinPartitions("shard")
        .mapInArrow(merge, BLOCK_SCHEMA)
    )


def _count_by_shard(
    rows: DataFrame,
    count: Callable[[Batches], Iterator[ContextCounts]],
    stages: list[ShuffleStage],
    codebook: Codebook,
) -> DataFrame:
    def count_and_partition(batches: Batches) -> Batches:
        return (
            blocks_to_batch(_partition_counts(counts, stages[0], codebook))
            for counts in count(batches)
            if len(counts.entries.words)
        )

    return _merge_count_blocks(
        rows.mapInArrow(count_and_partition, BLOCK_SCHEMA), stages, codebook
    )


def _unpack_blocks(
    batches: Batches, codebook: Codebook
) -> Iterator[tuple[int, ContextCounts]]:
    for shard, blocks in group_blocks_by_shard(batches):
        yield from (
            (shard, ContextCounts.unpacked(block, codebook)) for block in blocks
        )


def _build_word_counts(
    words: np.ndarray,
    counts: np.ndarray,
    labels: list[int],
    label: np.ndarray | int = 0,
) -> ContextCounts:
    """Build ``ContextCounts`` with one entry per word. ``words`` must be sorted, and ``label`` indexes ``labels``."""
    entries = WordCounts(
        words, np.arange(len(words)), np.zeros_like(words) + label, counts
    )
    return ContextCounts(entries, np.array(labels))


def _count_unigrams(batches: Batches) -> Iterator[ContextCounts]:
    for batch in slice_by_text_size(batches, SLICE_BYTES):
        yield _build_word_counts(
            *np.unique(_tokens(batch)[0], return_counts=True), [ROOT]
        )


def _count_next_words(
    batches: Batches, depth: int, wanted: BloomFilter, hot: HotWords
) -> Iterator[ContextCounts]:
    """Yield next-word counts per batch slice for the contexts at ``depth`` that pass the Bloom filter."""
    for batch in slice_by_text_size(batches, SLICE_BYTES):
        tokens, _ = _tokens(batch)
        contexts = _hash_contexts(tokens, depth)[-1]
        positions = np.flatnonzero(wanted.passes(contexts))
        yield ContextCounts.of(
            hot.spread(tokens[positions], tokens[positions - 1]),
            contexts[positions],
            depth,
        )


def _compute_word_stats(
    counts: DataFrame, n_shards: int
) -> tuple[np.ndarray, int, HotWords]:
    """Compute the token count per shard, the vocabulary size and the hot words from unigram counts."""

    def compute_shard_sizes(batches: Batches) -> Batches:
        for shard, (entries, _) in _unpack_blocks(batches, NO_CODEBOOK):
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "tokens": [entries.count.sum()],
                    "types": [len(entries.words)],
                }
            )

    def find_hot_words(batches: Batches) -> Batches:
        for _, (entries, _) in _unpack_blocks(batches, NO_CODEBOOK):
            yield pa.record_batch(
                {"word": entries.words, "count": entries.count}
            ).filter(entries.count > hot_threshold)

    shard_tokens = np.zeros(n_shards, np.int64)
    n_types = 0
    for shard, tokens, types in counts.mapInArrow(
        compute_shard_sizes, "shard long, tokens long, types long"
    ).collect():
        shard_tokens[shard], n_types = tokens, n_types + types
    hot_threshold = max(shard_tokens.sum() // (n_shards * _HOT_WORDS_PER_SHARD), 1)
    words, frequencies = map(
        np.asarray,
        counts.mapInArrow(find_hot_words, "word long, count long")
        .toArrow()
        .sort_by("word"),
    )
    return (
        shard_tokens,
        n_types,
        HotWords(words, frequencies, frequencies // hot_threshold + 1),
    )


def _extend_contexts(
    counts: DataFrame,
    codebook: Codebook,
    nodes: DataFrame,
    hot: HotWords,
    min_count: int,
) -> DataFrame:
    """Build the next tree level by extending each node with the next words that reach ``min_count`` in a ``shard``."""

    def find_frequent_ngrams(batches: Batches) -> Batches:
        for shard, (entries, contexts) in _unpack_blocks(batches, codebook):
            is_frequent = entries.count >= min_count
            columns = (
                contexts[entries.label[is_frequent]],
                hot.originals(entries.words)[entries.word[is_frequent]],
                entries.count[is_frequent],
            )
            yield pa.record_batch(
                [*columns, np.full(is_frequent.sum(), shard)],
                ["context", "word", "total", "shard"],
            )

    def extend(batches: Batches) -> Batches:
        for batch in batches:
            context, parent, depth, word = (
                np.asarray(batch[name])
                for name in ("context", "parent", "depth", "word")
            )
            extended_hashes = {
                "context": extended(context, word),
                "parent": np.where(depth, extended(parent, word), ROOT),
            }
            yield pa.record_batch(
                extended_hashes
                | {"depth": depth + 1, "total": batch["total"], "shard": batch["shard"]}
            )

    ngrams = stored(
        counts.mapInArrow(
            find_frequent_ngrams, "context long, word long, total long, shard long"
        )
    )
    ngrams = ngrams.join(nodes.select("context", "parent", "depth"), "context").filter(
        f"depth = 0 OR word != {END}"
    )
    return ngrams.mapInArrow(
        extend, "context long, parent long, depth long, total long, shard long"
    )


def _mark_common_nodes(level: DataFrame, n_nodes: int, capacity: int) -> DataFrame:
    """Set ``is_common`` on at most ``capacity`` nodes, choosing those with the highest token totals."""
    if not 0 < capacity < n_nodes:
        return level.withColumn("is_common", lit(capacity > 0))
    relative_error = 1e-4
    (threshold,) = level.approxQuantile(
        "total",
        [min(1 - (capacity - 1) / n_nodes + relative_error, 1.0)],
        relative_error,
    )
    return level.withColumn("is_common", col("total") > threshold)


def _collect_in_chunks(table: DataFrame) -> Iterator[list[np.ndarray]]:
    """Collect a bounded integer DataFrame as compressed chunks, which use far less driver memory than rows."""

    def compress_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch({"block": [compress_columns(*np.stack(batch.columns))]})
            for batch in filter(len, batches)
        )

    return (
        unpack(row.block)
        for row in table.mapInArrow(compress_batches, "block array<binary>").collect()
    )


def _collect_common_contexts(nodes: DataFrame) -> np.ndarray:
    chunks = (
        contexts
        for (contexts,) in _collect_in_chunks(
            nodes.filter("is_common").select("context")
        )
    )
    return np.sort(np.concatenate([NO_CODEBOOK.hashes, *chunks]))


def _build_codebook(spark: SparkSession, *contexts: np.ndarray) -> Codebook:
    return Codebook(shared(spark, np.sort(np.concatenate(contexts), kind="stable")))


def _collect_common_nodes(
    nodes: DataFrame, codebook: Codebook, n_tokens: int, n_types: int
) -> Nodes:
    """Collect the nodes whose contexts are in the codebook, with the root first."""
    root = (
        np.int32(0),
        np.uint16(0),
        *(np.min_scalar_type(n).type(n) for n in (n_tokens, n_types)),
        True,
    )
    common = Nodes(
        codebook.hashes, *(np.full(len(codebook.hashes), value) for value in root)
    )
    for contexts, parents, *columns in _collect_in_chunks(
        nodes.filter("is_common").select(*Nodes._fields)
    ):
        indices, parents = np.searchsorted(codebook.hashes, [contexts, parents])
        for column, values in zip(common[1:], (parents, *columns)):
            column[indices] = values
    return Nodes(
        codebook.hashes, *(shared(nodes.sparkSession, column) for column in common[1:])
    )


def _find_context_shards(
    counts: DataFrame,
    depth_codebooks: list[Codebook],
    codebook: Codebook,
    stages: list[ShuffleStage],
) -> DataFrame:
    """Return each ``context`` with its distinct next-word count (``types``) and, if rare, its shards (``holders``)."""

    def count_types_by_shard(batches: Batches) -> Iterator[ContextCounts]:
        for shard, block, depth in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            entries, contexts = ContextCounts.unpacked(block, depth_codebooks[depth])
            yield _build_word_counts(contexts, np.bincount(entries.label), [shard])

    def aggregate_by_context(batches: Batches) -> Batches:
        for _, (entries, shards) in _unpack_blocks(batches, codebook):
            is_rare = (find(codebook.hashes, entries.words) < 0)[entries.word]
            offsets = np.searchsorted(
                entries.word[is_rare], np.arange(len(entries.words) + 1)
            )
            types = np.add.reduceat(entries.count, run_offsets(entries.word)[:-1])
            shard_lists = list_array(shards[entries.label[is_rare]], offsets)
            yield pa.record_batch(
                {"context": entries.words, "types": types, "holders": shard_lists}
            )

    type_counts = _count_by_shard(
        counts.filter("depth > 0"), count_types_by_shard, stages, codebook
    )
    return type_counts.mapInArrow(
        aggregate_by_context, "context long, types long, holders array<long>"
    )


def _pack_node_blocks(batches: Batches) -> Batches:
    """Pack each batch of nodes into one block per destination shard listed in ``holders``."""
    for batch in filter(len, batches):
        shards, rows = np.asarray(batch["holders"].flatten()), np.asarray(
            pc.list_parent_indices(batch["holders"])
        )
        order, columns = np.argsort(shards, kind="stable"), np.stack(
            batch.drop_columns("holders").columns
        )
        shard_groups = (
            order[start:end] for start, end in pairwise(run_offsets(shards[order]))
        )
        yield blocks_to_batch(
            (shards[indices[0]], compress_columns(*columns[:, rows[indices]]))
            for indices in shard_groups
        )


def _map_shards(
    model: SuffixTreeModel,
    stage: ShuffleStage,
    shard_fn: Callable[[Shard, Iterator[Block]], Batches],
    requests: DataFrame | None = None,
) -> DataFrame:
    """Apply ``shard_fn`` to each task's shard and request blocks, and return the resulting blocks."""
    spark = model.nodes.sparkSession
    smoothing = model.smoothing

    def process_partition(batches: Batches) -> Batches:
        rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for _, task_rows in groupby(rows, itemgetter(0)):
            counts = {}
            rare_nodes = []
            request_blocks = iter(())
            for kind, group in groupby(task_rows, itemgetter(1)):
                blocks = map(itemgetter(2), group)
                if kind == _REQUESTS:
                    request_blocks = blocks
                    break
                if kind == _NODES:
                    rare_nodes = list(map(unpack, blocks))
                else:
                    (counts[kind],) = blocks
            yield from shard_fn(Shard(counts, rare_nodes, smoothing), request_blocks)

    rare_node_blocks = (
        model.nodes.filter("NOT is_common")
        .select(*Nodes._fields, "holders")
        .mapInArrow(_pack_node_blocks, BLOCK_SCHEMA)
    )
    task_shards = lengths_to_segment_ids(np.diff(stage.first_task))
    tasks = spark.createDataFrame(
        pa.table(
            {"shard": task_shards, "task": np.arange(len(task_shards), dtype=np.int32)}
        )
    )
    task_inputs = (
        model.counts.selectExpr("shard", "depth AS kind", "block")
        .union(rare_node_blocks.select("shard", lit(_NODES), "block"))
        .join(broadcast(tasks), "shard")
        .selectExpr("task AS shard", "kind", "block")
    )
    if requests is not None:
        task_inputs = task_inputs.union(
            requests.select("shard", lit(_REQUESTS), "block")
        )
    return (
        stage.deliver(task_inputs)
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(process_partition, BLOCK_SCHEMA)
    )


def _prune_model(
    model: SuffixTreeModel, stages: list[ShuffleStage], depth: int, min_gain: float
) -> SuffixTreeModel:
    """Return a model that retains only the nodes that pass the divergence test, and their ancestors."""
    codebook = Codebook(model.smoothing.common.context)

    def compute_partial_gains(shard: Shard, _requests: Iterator[Block]) -> Batches:
        gain_units = np.rint(shard.gains() / _GAIN_UNIT).astype(np.int64)
        if len(nodes := np.flatnonzero(gain_units)):
            gains_and_losses = _build_word_counts(
                shard.nodes.context[nodes],
                np.abs(gain_units[nodes]),
                [0, 1],
                gain_units[nodes] < 0,
            )
            yield blocks_to_batch(
                _partition_counts(gains_and_losses, stages[0], codebook)
            )

    def sum_gains(batches: Batches) -> Batches:
        for _, (entries, is_loss) in _unpack_blocks(batches, codebook):
            gain_units = np.bincount(
                entries.word,
                np.where(is_loss[entries.label], -entries.count, entries.count),
            )
            yield pa.record_batch(
                {"context": entries.words, "gain": gain_units * _GAIN_UNIT}
            )

    gain_blocks = _merge_count_blocks(
        _map_shards(model, stages[-1], compute_partial_gains), stages, codebook
    )
    gains = model.nodes.join(
        gain_blocks.mapInArrow(sum_gains, "context long, gain double"),
        "context",
        "left",
    )
    retained_dfs = [
        stored(gains.filter(zeroifnull("gain") >= min_gain).select("context"))
    ]
    for _ in range(depth - 1):
        retained_dfs.append(
            model.nodes.join(retained_dfs[-1], "context", "left_semi")
            .selectExpr("parent AS context")
            .distinct()
        )
    retained = (
        reduce(DataFrame.union, retained_dfs)
        .distinct()
        .withColumn("is_retained", lit(True))
    )
    nodes = stored(
        model.nodes.drop("is_retained")
        .join(retained, "context", "left")
        .fillna(False, "is_retained")
    )
    is_retained = (
        find(_collect_common_contexts(nodes.filter("is_retained")), codebook.hashes)
        >= 0
    )
    common = model.smoothing.common._replace(
        is_retained=shared(nodes.sparkSession, is_retained)
    )
    return replace(
        model, nodes=nodes, smoothing=model.smoothing._replace(common=common)
    )


def _fit(
    texts: DataFrame, max_depth: int, min_count: int, min_gain: float, discount: float
) -> SuffixTreeModel:
    spark = texts.sparkSession
    estimated_tokens = count_text_bytes(texts) / _BYTES_PER_TOKEN
    n_shards = max(
        math.ceil(estimated_tokens / SHARD_TOKENS),
        min(spark.sparkContext.defaultParallelism, 16),
    )
    stages = route(np.ones(n_shards), n_shards)

    counts = [_count_by_shard(texts, _count_unigrams, stages, NO_CODEBOOK)]
    depth_codebooks = [NO_CODEBOOK]
    common_contexts = []
    shard_tokens, n_types, hot = _compute_word_stats(counts[0], n_shards)
    root_exprs = (
        f"{ROOT}L AS {name}"
        for name in ("context", "parent", "depth", "total", "shard")
    )
    levels = [spark.range(0, 1, 1, 1).selectExpr(*root_exprs, "true AS is_common")]
    remaining_capacity = COMMON_NODES
    for depth in range(1, max_depth + 1):
        level, n_nodes = materialize_with_metric(
            _extend_contexts(
                counts[-1], depth_codebooks[-1], levels[-1], hot, min_count
            ),
            F.count("*"),
        )
        if not n_nodes:
            break
        levels.append(_mark_common_nodes(level, n_nodes, remaining_capacity))
        remaining_capacity -= n_nodes
        common_contexts.append(_collect_common_contexts(levels[-1]))
        depth_codebooks.append(
            _build_codebook(spark, common_contexts[0], *common_contexts[1:][-1:])
        )
        count_fn = partial(
            _count_next_words,
            depth=depth,
            wanted=_build_context_filter(level, n_nodes),
            hot=hot,
        )
        counts.append(_count_by_shard(texts, count_fn, stages, depth_codebooks[-1]))

    all_counts = reduce(
        DataFrame.union,
        (table.withColumn("depth", lit(n)) for n, table in enumerate(counts)),
    )
    codebook = _build_codebook(spark, np.array([ROOT]), *common_contexts)
    nodes = reduce(DataFrame.union, levels).join(
        _find_context_shards(all_counts, depth_codebooks, codebook, stages), "context"
    )
    # Include the shard that counted the node itself, since its backoff weight is applied there.
    target_shards = array_union("holders", array("shard"))
    nodes = stored(
        nodes.withColumns({"holders": target_shards, "is_retained": lit(True)}).drop(
            "shard"
        )
    )
    smoothing = SmoothingParams(
        _collect_common_nodes(nodes, codebook, shard_tokens.sum(), n_types),
        hot,
        discount,
    )
    return _prune_model(
        SuffixTreeModel(nodes, all_counts, smoothing, shard_tokens),
        stages,
        len(common_contexts),
        min_gain,
    )


def fit(
    docs: DataFrame,
    max_depth: int = 4,
    *,
    min_count: int = 10,
    min_gain: float = 5.0,
    discount: float = 0.85,
) -> SuffixTreeModel:
    """Fit a model on ``text``, treating nulls as empty. With no input rows, every token has probability 1.

    Every context of up to ``max_depth`` tokens that precedes at least ``min_count`` tokens is a candidate,
    regardless of corpus size. A candidate is retained, along with its suffixes, if its count times its
    divergence from its parent is at least ``min_gain`` nats. Texts are never truncated, duplicate
    rows are each counted, and other columns are ignored.
    """
    if not (0 < discount < 1 and min_count >= 2):
        raise ValueError("Need a discount between 0 and 1 and a min_count of 2 or more")
    with eager_shuffle_cleanup(docs.sparkSession):
        return _fit(
            docs.select(col("text").cast("string")),
            max_depth,
            min_count,
            min_gain,
            discount,
        )


def _find_longest_contexts(
    tokens: np.ndarray, retained_filter: BloomFilter, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted required contexts, their parent indices, and the index of each token's longest context.

    A token requires a context if it is retained, or if extending it with the token gives a retained context.
    """
    contexts_by_depth = _hash_contexts(tokens, depth)
    is_required = np.ones(len(tokens), bool)
    retained_masks = [*map(retained_filter.passes, contexts_by_depth), ~is_required]
    longest = np.zeros_like(tokens)
    required = [np.array([ROOT])]
    parents = [np.array([0])]
    for contexts, (is_retained, is_extension_retained) in zip(
        contexts_by_depth, pairwise(retained_masks)
    ):
        is_required &= is_retained | np.roll(is_extension_retained, -1)
        positions = np.flatnonzero(is_required)
        distinct, codes = factorize_contexts(contexts[positions], len(required))
        parents.append(np.empty_like(distinct))
        parents[-1][codes], longest[positions] = longest[positions], codes + sum(
            map(len, required)
        )
        required.append(distinct)
    order = np.argsort(contexts := np.concatenate(required), kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (
        contexts[order],
        inverse_order[np.concatenate(parents)[order]],
        inverse_order[longest],
    )


def _build_score_requests(
    batch: pa.RecordBatch,
    first_text_id: int,
    retained_filter: BloomFilter,
    hot: HotWords,
    depth: int,
) -> ScoreRequests:
    tokens, lengths = _tokens(batch)
    contexts, parents, longest = _find_longest_contexts(tokens, retained_filter, depth)
    words = np.where(longest, hot.spread(tokens, np.roll(tokens, 1)), tokens)
    text_indices = lengths_to_segment_ids(lengths)
    labels = longest * len(batch) + text_indices
    is_salted = words != tokens
    entries = WordCounts.of(
        np.append(words, tokens[is_salted]), np.append(labels, text_indices[is_salted])
    )
    return ScoreRequests(
        entries,
        contexts,
        parents,
        first_text_id + np.arange(len(batch)),
        np.asarray(batch["key"]),
    )


def _compute_partial_scores(
    texts: DataFrame, model: SuffixTreeModel, n_tasks: int
) -> DataFrame:
    """Return blocks of partial sums per text and shard, routed back to each text's source partition.

    Tasks are allocated in proportion to each shard's token count, so a skewed shard is replicated
    across many tasks. Each task computes its shard's weights first, then streams through the requests.
    """
    n_nodes, depth = model.tree.agg(F.count("*"), zeroifnull(F.max("depth"))).first()
    retained_filter = _build_context_filter(model.tree, n_nodes)
    stages = route(model.shard_tokens, n_tasks)
    hot = model.smoothing.hot
    codebook = Codebook(model.smoothing.common.context)

    def build_requests(batches: Batches) -> Batches:
        first_text_id = current_partition_id() << POSITION_BITS
        for batch in slice_by_text_size(batches, SLICE_BYTES):
            yield blocks_to_batch(
                _partition_counts(
                    _build_score_requests(
                        batch, first_text_id, retained_filter, hot, depth
                    ),
                    stages[0],
                    codebook,
                )
            )
            first_text_id += len(batch)

    def repartition_requests(group: list[Block], stage: ShuffleStage) -> RoutedBlocks:
        return _partition_counts(
            ScoreRequests.joined(
                [ScoreRequests.unpacked(block, codebook) for block in group]
            ),
            stage,
            codebook,
        )

    def score_shard(shard: Shard, blocks: Iterator[Block]) -> Batches:
        weights = shard.weights()
        for requests in (ScoreRequests.unpacked(block, codebook) for block in blocks):
            yield blocks_to_batch(
                build_response_blocks(requests, shard.answer(requests, weights))
            )

    # Sort by key so that text ids are deterministic across task retries.
    blocks = (
        texts.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(build_requests, BLOCK_SCHEMA)
    )
    return _map_shards(
        model, stages[-1], score_shard, relayed(blocks, stages, repartition_requests)
    )


def _sum_scores_by_text(batches: Batches) -> Batches:
    for _, blocks in group_blocks_by_shard(batches):
        keys, sums = sum_response_blocks(blocks, 4)
        yield pa.record_batch(
            [keys, *sums], ["key", "tokens", "unknown", "base", "added"]
        )


def score(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the full text under the tree, and ``base_score`` is the same under the
    root unigram model. ``n_known`` counts the tokens seen in training.

    A null, empty or blank text consists of only the end token. Null ids and duplicate rows are scored like any
    other row. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs).withColumn(
        "key", shiftrightunsigned(xxhash64("doc"), 1)
    )
    partial_scores = _compute_partial_scores(
        texts, model, math.ceil(count_text_bytes(docs) / SCORING_TASK_BYTES)
    )
    schema = "key long, tokens double, unknown double, base double, added double"
    with eager_shuffle_cleanup(docs.sparkSession):
        sums = stored(
            partial_scores.repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(_sum_scores_by_text, schema)
        )
    return texts.join(sums.dropDuplicates(["key"]), "key").selectExpr(
        "doc",
        "doc.doc_id",
        "bigint(tokens) AS n_tokens",
        "bigint(tokens - unknown) AS n_known",
        "base AS base_score",
        "base + added AS score",
    )
