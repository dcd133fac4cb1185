"""One shard of a probabilistic suffix tree: per-context counts for a subset of words, and the scores derived from them.

Moving from a parent to a child node changes a token's log probability by two terms: the node's back-off weight, and a
lift if the token was observed after the node. Each term belongs to a single n-gram, and both can be computed in the
shard of that n-gram's last word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from optionbook.llm.arrays import find
from optionbook.llm.score_requests import ScoreRequests
from optionbook.llm.word_shards import (
    WORD_COLUMNS,
    Block,
    Codebook,
    WordCounts,
    argsort_hashes,
    unpack,
    decompress_columns,
)
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tokens are odd numbers, and the root is the empty context.
END, ROOT = 1, 0

_HASH_BASE = np.uint64(0xBF58476D1CE4E5BB)
_CHUNK_ENTRIES = 50_000
_EMPTY_ARRAY = np.zeros(0, np.int64)


def extended(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Extend each context hash with the following token, giving the next token's context one level deeper.

    Tokens are already hashes and contexts are short, so a polynomial hash is enough to distinguish contexts.
    """
    return (contexts.view(np.uint64) * _HASH_BASE + tokens.view(np.uint64)).view(
        np.int64
    ) & (1 << 63) - 1


class HotWords(NamedTuple):
    """Sorted ``words`` frequent enough to overload a shard, with their ``counts``. There are at most a few per shard.

    After a context, a hot word is salted to one of its ``n_aliases`` aliases: even numbers whose low bits hold its
    index in ``words``.
    """

    words: np.ndarray
    counts: np.ndarray
    n_aliases: np.ndarray

    def spread(self, tokens: np.ndarray, prev_tokens: np.ndarray) -> np.ndarray:
        """Replace each hot token with an alias, deriving the salt from the previous token."""
        hot_positions = np.flatnonzero(np.isin(tokens, self.words))
        salted = tokens.copy()
        hot_idx = np.searchsorted(self.words, tokens[hot_positions])
        salt = (prev_tokens[hot_positions] >> 1) % self.n_aliases[hot_idx]
        # The high bits determine the shard, so a word's aliases are spaced evenly over their range.
        high_bits = (
            (tokens[hot_positions] >> 32) + (salt << 31) // self.n_aliases[hot_idx]
        ) % (1 << 31)
        salted[hot_positions] = high_bits << 32 | hot_idx << 1
        return salted

    def resolved(
        self, words: np.ndarray, values: np.ndarray, hot_values: np.ndarray
    ) -> np.ndarray:
        """Return a copy of ``values`` in which each alias takes its hot word's value from ``hot_values``."""
        is_alias, values = words & 1 == 0, values.copy()
        values[is_alias] = hot_values[(words[is_alias] & 0xFFFFFFFF) >> 1]
        return values

    def originals(self, words: np.ndarray) -> np.ndarray:
        return self.resolved(words, words, self.words)


class Nodes(NamedTuple):
    """Sorted contexts, each with its ``parent`` index and its ``total`` and distinct (``types``) next-token counts."""

    context: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    total: np.ndarray
    types: np.ndarray
    is_retained: np.ndarray

    def including(
        self, rare_parts: Sequence[Sequence[np.ndarray]]
    ) -> tuple[Nodes, np.ndarray]:
        """Merge in more nodes, given as columns, and return the result with the new index of each existing node.

        The added nodes reference their parents by context hash. A node with a missing ancestor gets parent -1.
        """
        if not rare_parts:
            return self, np.arange(len(self.context), dtype=np.int32)
        order = argsort_hashes(np.concatenate([part[0] for part in rare_parts]))
        rare = Nodes(*(np.concatenate(column)[order] for column in zip(*rare_parts)))
        insert_at = np.searchsorted(self.context, rare.context)
        contexts = np.insert(self.context, insert_at, rare.context)
        rare_idx = insert_at + np.arange(len(insert_at))
        base_idx = np.delete(np.arange(len(contexts), dtype=np.int32), rare_idx)
        base, rare = self._replace(parent=base_idx[self.parent]), rare._replace(
            parent=find(contexts, rare.parent)
        )
        nodes = Nodes(
            contexts,
            *(
                np.insert(column, insert_at, values)
                for column, values in zip(base[1:], rare[1:])
            ),
        )
        for _ in range(rare.depth.max()):
            nodes.parent[rare_idx[nodes.parent[nodes.parent[rare_idx]] < 0]] = -1
        return nodes, base_idx

    def in_codebook(self, depth: int) -> np.ndarray:
        """Return the indices of the nodes in the codebook for ``depth``. Depth-1 contexts are the frequent words."""
        return np.flatnonzero((self.depth == 1) | (self.depth == depth))

    def codebook(self, depth: int) -> Codebook:
        return Codebook(self.context[self.in_codebook(depth)])


class SmoothingParams(NamedTuple):
    """Parameters shared by all shards. The ``common`` nodes are bounded in number and include their parents."""

    common: Nodes
    hot: HotWords
    discount: float


class _DepthCounts(NamedTuple):
    """A chunk of counts at one depth. ``shorter`` indexes the (word, parent node) entry at the previous depth."""

    places: slice
    word: np.ndarray
    node: np.ndarray
    count: np.ndarray
    shorter: np.ndarray


class Shard:
    """A shard's count blocks by depth, with the common nodes and the ``rare_nodes`` relevant to it."""

    def __init__(
        self,
        counts: dict[int, Block],
        rare_nodes: list[Sequence[np.ndarray]],
        smoothing: SmoothingParams,
    ):
        self._counts, (self._common, self._hot, self._discount) = counts, smoothing
        self.nodes, self._common_places = self._common.including(rare_nodes)
        unigrams = (
            WordCounts.unpacked(counts[0])
            if 0 in counts
            else WordCounts(*[_EMPTY_ARRAY] * 4)
        )
        self._singles = unigrams.words
        self._single_counts = np.append(unigrams.count, 0)
        self._words = (
            self._common.codebook(1).unpacked(counts[1][:2])
            if 1 in counts
            else _EMPTY_ARRAY
        )

    def gains(self) -> np.ndarray:
        """Compute this shard's contribution to each node's gain: its total times its KL divergence from its parent.

        Uses leave-one-out estimates. Over a large vocabulary, raw counts would make any context look
        different by chance.
        """
        gains = np.zeros(len(self.nodes.context))
        prev_probs = self._at_root(self._seen(self._words), left_out=1)
        for keys, chunks in self._levels():
            probs = np.empty(len(keys))
            for chunk in chunks:
                probs[chunk.places] = self._smoothed(
                    chunk, parent_probs := prev_probs[chunk.shorter], left_out=1
                )
                np.add.at(
                    gains,
                    chunk.node,
                    chunk.count * np.log(probs[chunk.places] / parent_probs),
                )
            prev_probs = probs
        return gains

    def weights(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per depth, the sorted entry keys and their cumulative lift and back-off weights from depth 1."""
        prev_probs = self._at_root(self._seen(self._words))
        prev_sums = np.zeros(len(self._words))
        levels = []
        tokens = self._hot.originals(self._words)
        for keys, chunks in self._levels():
            probs = np.empty(len(keys))
            sums = np.empty(len(keys))
            for chunk in chunks:
                parent_probs = prev_probs[chunk.shorter]
                node_idx = chunk.node
                is_repeated = chunk.count > 1
                lift = (chunk.count - self._discount) / (
                    self._discount * self.nodes.types[node_idx] * parent_probs
                )
                chunk_sums = prev_sums[chunk.shorter] + np.log10(
                    1 + lift * self.nodes.is_retained[node_idx]
                )
                next_contexts = extended(
                    self.nodes.context[node_idx[is_repeated]],
                    tokens[chunk.word[is_repeated]],
                )
                chunk_sums[is_repeated] += self._back_offs(next_contexts)
                probs[chunk.places], sums[chunk.places] = (
                    self._smoothed(chunk, parent_probs),
                    chunk_sums,
                )
            prev_probs, prev_sums = probs, sums
            levels.append((keys, prev_sums))
        return levels

    def answer(
        self, requests: ScoreRequests, weights: list[tuple[np.ndarray, np.ndarray]]
    ) -> list[np.ndarray]:
        """Return this shard's per-text token count, unknown token count, root log10 probability and tree adjustment.

        A hot word is also requested as an unsalted unigram, so its aliases do not count as tokens.
        """
        entries, (context_idx, text_idx) = requests.entries, requests.labels()
        unigram_counts = self._seen(entries.words)
        is_token = entries.words & 1 == 1
        deltas = (is_token * self._back_offs(entries.words))[entries.word]
        word_idx = find(self._words, entries.words)[entries.word]
        node_idx = self._deepest_nodes(requests)[context_idx]
        depths = self.nodes.depth[node_idx] * (word_idx >= 0)
        for depth, (keys, sums) in reversed(list(enumerate(weights, 1))):
            deeper = np.flatnonzero(depths > depth)
            pending = np.flatnonzero(depths >= depth)
            node_idx[deeper] = self.nodes.parent[node_idx[deeper]]
            match_idx = find(
                keys, word_idx[pending] * len(self.nodes.context) + node_idx[pending]
            )
            deltas[pending[match_idx >= 0]] += sums[match_idx[match_idx >= 0]]
            depths[pending[match_idx >= 0]] = 0
        stats = (
            is_token,
            unigram_counts == 0,
            is_token * np.log10(self._at_root(unigram_counts)),
        )
        return [
            np.bincount(text_idx, entries.count * term)
            for term in (*(s[entries.word] for s in stats), deltas)
        ]

    def _deepest_nodes(self, requests: ScoreRequests) -> np.ndarray:
        """Find each context's longest suffix that is in this shard along with all its ancestors.

        Longer suffixes have no counts in this shard.
        """
        nodes = self._common_places[requests.in_book]
        unresolved = np.flatnonzero(requests.in_book < 0)
        match_idx = find(self.nodes.context, requests.contexts[unresolved])
        nodes[unresolved] = np.where(self.nodes.parent[match_idx] < 0, -1, match_idx)
        while len(unresolved := unresolved[nodes[unresolved] < 0]):
            nodes[unresolved] = nodes[requests.parents[unresolved]]
        return nodes

    def _nodes_in(self, context_block: Block, depth: int) -> np.ndarray:
        """Return the node index of each packed context, or -1. Only contexts outside the codebook need a search."""
        deltas, raw_hashes = unpack(context_block)
        codebook_nodes = self._common_places[
            self._common.in_codebook(depth)[np.cumsum(deltas)]
        ]
        insert_at = codebook_nodes.searchsorted(
            np.int32(self.nodes.context.searchsorted(raw_hashes))
        )
        return np.insert(
            codebook_nodes, insert_at, find(self.nodes.context, raw_hashes)
        )

    def _levels(self) -> Iterator[tuple[np.ndarray, Iterator[_DepthCounts]]]:
        keys = _EMPTY_ARRAY
        for depth in sorted(self._counts.keys() - {0}):
            keys, chunks = self._level(depth, keys)
            yield keys, chunks

    def _level(
        self, depth: int, prev_keys: np.ndarray
    ) -> tuple[np.ndarray, Iterator[_DepthCounts]]:
        """Return a depth's sorted entry keys and a chunk iterator. The keys are populated as chunks are consumed."""
        block = self._counts[depth]
        n_nodes = len(self.nodes.context)
        sizes, labels, counts = decompress_columns(block[2:WORD_COLUMNS])
        words = np.int32(
            self._words.searchsorted(self._common.codebook(depth).unpacked(block[:2]))
        ).repeat(sizes)
        nodes = self._nodes_in(block[WORD_COLUMNS:], depth)
        # Contexts that were filter false positives have counts but no node.
        has_node = (nodes >= 0)[labels]
        parents = self.nodes.parent[nodes]
        columns = [column[has_node] for column in (words, labels, counts)]
        keys = np.empty(has_node.sum(), np.int64)

        def iter_chunks() -> Iterator[_DepthCounts]:
            for span in (
                slice(start, start + _CHUNK_ENTRIES)
                for start in range(0, len(keys), _CHUNK_ENTRIES)
            ):
                word, label, count = (
                    column[span].astype(np.int64) for column in columns
                )
                keys[span] = word * n_nodes + nodes[label]
                parent_entry_idx = (
                    np.searchsorted(prev_keys, word * n_nodes + parents[label])
                    if depth > 1
                    else word
                )
                yield _DepthCounts(span, word, nodes[label], count, parent_entry_idx)

        return keys, iter_chunks()

    def _seen(self, words: np.ndarray) -> np.ndarray:
        return self._hot.resolved(
            words, self._single_counts[find(self._singles, words)], self._hot.counts
        )

    def _at_root(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        return (counts - left_out + 1) / (
            int(self.nodes.total[0]) - left_out + int(self.nodes.types[0]) + 1
        )

    def _smoothed(
        self, chunk: _DepthCounts, parent_probs: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return each word's smoothed probability given its node, holding out ``left_out`` occurrences of the entry."""
        counts = chunk.count - left_out
        total = self.nodes.total[chunk.node] - left_out
        back_off_mass = self._discount * (
            self.nodes.types[chunk.node] - left_out * (counts == 0)
        )
        return (
            np.maximum(counts - self._discount, 0) + back_off_mass * parent_probs
        ) / total

    def _back_offs(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's log10 back-off weight, or 0 if it is not a retained node."""
        order = argsort_hashes(contexts)
        node_idx = np.empty_like(contexts)
        node_idx[order] = find(self.nodes.context, contexts[order])
        retained = np.flatnonzero(
            (node_idx > 0) & (self.nodes.is_retained[node_idx] > 0)
        )
        back_offs = np.zeros(len(node_idx))
        node_idx = node_idx[retained]
        back_offs[retained] = np.log10(
            self._discount * self.nodes.types[node_idx] / self.nodes.total[node_idx]
        )
        return back_offs
