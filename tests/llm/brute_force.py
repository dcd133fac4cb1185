"""Plain versions of what several operators compute, to compare them with."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from tests.llm.corpus import split_words


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(count: int, links: Iterable[tuple[int, int]]) -> list[int]:
    labels = list(range(count))
    for left, right in links:
        smaller, larger = sorted((labels[left], labels[right]))
        if smaller != larger:
            labels = [smaller if label == larger else label for label in labels]
    return labels


def find_cluster_representatives(texts: Sequence[str | None], width: int) -> list[int]:
    """For each text, the index of the first one in its component at a similarity of 80%."""
    sets = [shingle_set(text, width) for text in texts]
    pairs = combinations([index for index, shingles in enumerate(sets) if shingles], 2)
    links = (
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    )
    return connected_components(len(texts), links)


def find_periodic_runs(
    words: Sequence, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """The start, length and period of every run, by walking along the whole text once for each period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place + period == len(words) or words[place] != words[place + period]:
                if place + period - start >= max(min_words, min_repeats * period):
                    periods.setdefault((start, place + period - start), period)
                start = place + 1
    return sorted(
        ((*stretch, period) for stretch, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeats(words: Sequence, runs: Iterable[tuple[int, int, int]]) -> list:
    dropped = {
        place
        for start, length, period in runs
        for place in range(start + period, start + length)
    }
    return [word for place, word in enumerate(words) if place not in dropped]
