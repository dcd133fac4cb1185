import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from optionbook.llm import frames, queries, suffix_tree, word_routes, word_shards
from tests.llm.corpus import (
    documents,
    numbered,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
    split_words,
)
from tests.support import sample_data_dir

END = "end"


class ReferenceTree:
    """Dict-based reference implementation of the suffix tree model. Context tokens are ordered most recent first."""

    def __init__(self, texts, depth, min_count, min_gain, discount):
        self.depth = depth
        self.discount = discount
        self.following = defaultdict(Counter)
        for token, history in (event for text in texts for event in self.events(text)):
            for length in range(len(history) + 1):
                self.following[history[:length]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }
        selected_contexts = [
            c
            for c, total in self.totals.items()
            if c and total >= min_count and self.gain(c) >= min_gain
        ]
        self.retained = {
            context[:length]
            for context in [(), *selected_contexts]
            for length in range(len(context) + 1)
        }

    def events(self, text):
        tokens = [END, *split_words(text, lower=True), END]
        return [
            (tokens[n], tuple(reversed(tokens[max(n - self.depth, 0) : n])))
            for n in range(1, len(tokens))
        ]

    def chance(self, token, context, n_held_out=0):
        counts = self.following[context]
        token_count = counts[token] - n_held_out
        total = self.totals[context] - n_held_out
        if not context:
            return (token_count + 1) / (total + len(counts) + 1)
        backoff_mass = self.discount * (len(counts) - (n_held_out and not token_count))
        return (
            max(token_count - self.discount, 0)
            + backoff_mass * self.chance(token, context[:-1], n_held_out)
        ) / total

    def gain(self, context):
        counts = self.following[context].items()
        return sum(
            n * math.log(self.chance(w, context, 1) / self.chance(w, context[:-1], 1))
            for w, n in counts
        )

    def state(self, history):
        return max(
            (
                history[:n]
                for n in range(len(history) + 1)
                if history[:n] in self.retained
            ),
            key=len,
        )

    def scores(self, text):
        events = self.events(text)
        base_score = sum(math.log10(self.chance(token, ())) for token, _ in events)
        score = sum(
            math.log10(self.chance(token, self.state(history)))
            for token, history in events
        )
        return (
            len(events),
            sum(token in self.following[()] for token, _ in events),
            base_score,
            score,
        )


def phrases(seed):
    choices = [
        "the cat sat down",
        "a cat ran off",
        "The dog sat up",
        "the the the",
        "and",
        f"rare{seed}",
    ]
    return " ".join(random.Random(seed).choices(choices, k=seed % 30))


@pytest.mark.parametrize("fan_out", [word_routes.FAN_OUT, 4], ids=["direct", "relayed"])
def test_scores_match_reference_across_shards_and_tasks(spark, monkeypatch, fan_out):
    monkeypatch.setattr(word_routes, "FAN_OUT", fan_out)
    monkeypatch.setattr(word_routes, "RELAY_BYTES", 2_000)
    for name, value in {
        "SHARD_TOKENS": 500,
        "SLICE_BYTES": 4_000,
        "SCORING_TASK_BYTES": 10_000,
    }.items():
        monkeypatch.setattr(suffix_tree, name, value)
    monkeypatch.setattr(word_shards, "MERGE_ENTRIES", 20)
    monkeypatch.setattr(suffix_tree, "COMMON_NODES", 4 * fan_out)
    train_rows = numbered(map(phrases, range(150))) + make_edge_case_rows()[:5]
    min_count = math.ceil(
        0.01 * sum(len(split_words(row["text"])) + 1 for row in train_rows)
    )
    model = suffix_tree.fit(
        documents(spark, train_rows),
        max_depth=3,
        min_count=min_count,
        min_gain=2,
        discount=0.7,
    )
    reference = ReferenceTree(
        [row["text"] for row in train_rows], 3, 0.01 * model.train_tokens, 2, 0.7
    )
    assert Counter([0, *(node.depth for node in model.tree.collect())]) == Counter(
        map(len, reference.retained)
    )
    assert (b"sat", b"dog") in reference.retained and (
        b"ran",
        b"cat",
    ) not in reference.retained
    assert sum(
        reference.chance(token, (b"sat", b"dog"))
        for token in [*reference.following[()], "new"]
    ) == pytest.approx(1)

    rows = numbered(map(phrases, range(140, 170))) + make_edge_case_rows()
    scores_df = suffix_tree.score(documents(spark, rows), model)
    actual = collect_sorted_tuples(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert actual == [
        pytest.approx(row)
        for row in sort_rows((r["doc_id"], *reference.scores(r["text"])) for r in rows)
    ]


@pytest.mark.parametrize(
    "filter_words", [frames.FILTER_WORDS, 1], ids=["roomy filter", "full filter"]
)
def test_rare_contexts_in_large_corpus_are_used_for_scoring(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(frames, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(suffix_tree, "COMMON_NODES", 5 * filter_words)
    text_at_min_count = prose(200, "often enough")
    text_below_min_count = prose(20, "too rare")
    long_context_texts = ["one two three four five", "zero two three four six"]
    train_texts = (
        ["la " * 1_000] * 1_100
        + [text_at_min_count] * 10
        + [text_below_min_count] * 9
        + long_context_texts * 10
    )
    reference = ReferenceTree(train_texts, 4, 10, 5.0, 0.85)
    assert (b"four", b"three", b"two", b"one") in reference.retained

    model = suffix_tree.fit(documents(spark, numbered(train_texts)))
    rows = numbered(
        [
            text_at_min_count,
            text_below_min_count,
            *long_context_texts,
            "one two three four six",
            "la la three four new",
        ]
    )
    scores_df = suffix_tree.score(documents(spark, rows), model)
    actual = collect_sorted_tuples(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert actual == [
        pytest.approx((row["doc_id"], *reference.scores(row["text"]))) for row in rows
    ]


def test_hot_word_counts_are_spread_across_shards(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "SHARD_TOKENS", 1_000)
    text = prose(800, "others").replace(" ", " the ")
    model = suffix_tree.fit(documents(spark, numbered([text] * 10)), max_depth=1)
    hot_words = model.smoothing.hot
    blocks = model.counts.filter("depth = 1").collect()
    codebook = model.smoothing.common.codebook(1)
    shards = (
        word_shards.ContextCounts.unpacked(row.block, codebook).entries
        for row in blocks
    )
    shard_counts = [
        entries.count[
            hot_words.originals(entries.words)[entries.word] == hot_words.words[0]
        ].sum()
        for entries in shards
    ]
    assert (
        hot_words.counts.tolist() == [sum(shard_counts)] == [7_990]
        and max(shard_counts) < 7_990 / 4
    )


def test_tree_outperforms_unigram_baseline_on_held_out_texts(spark):
    scores_df = queries.suffix_tree_scores(spark, sample_data_dir("sf0.01"))
    totals_by_split = {
        row[0]: row[1:]
        for row in scores_df.groupBy("held_out")
        .sum("score", "base_score", "n_tokens")
        .collect()
    }
    assert totals_by_split[True][0] > totals_by_split[True][1]
    assert totals_by_split[False][2] == scores_df.first().train_tokens


def test_empty_tables(spark):
    model = suffix_tree.fit(documents(spark, []))
    assert suffix_tree.score(documents(spark, []), model).collect() == []
    scores_df = suffix_tree.score(documents(spark, numbered(["two words"])), model)
    assert collect_sorted_tuples(
        scores_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)]


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_column_compression_round_trip(values):
    assert (
        word_shards.unpack(word_shards.compress_columns(np.array(values, np.int64)))[
            0
        ].tolist()
        == values
    )


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 30)))
def test_hashes_differing_only_in_low_bits_get_distinct_indices(values):
    distinct, indices = word_shards.numbered(np.array(values, np.int64))
    assert (
        distinct.tolist() == sorted(set(values))
        and distinct[indices].tolist() == values
    )
