"""Quality rules whose thresholds adapt to each language and source, in DataFrame functions alone.

Long words are normal in German and symbols are normal in source code, so no cutoff suits a whole corpus.
Each signal's quartiles are taken per language and source from mergeable sketches, which tasks fill on
their own and only then combine. A document fails where it lies far outside its group's quartiles. Unlike
a cut at a fixed percentile, that removes nothing from a group that is clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_count,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from optionbook.functions.values import once
from optionbook.llm.documents import WORD, doc_key, wrap_rows, text_or_empty
from optionbook.llm.frames import join_with_lookup, materialize_lookup, stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOL = r"[#*$%&|<>]"
SKETCH_ACCURACY = 10_000


class Signal(NamedTuple):
    """A ratio of a document's statistics, in SQL, that is suspect if high or, with ``two_sided``, if low.

    ``least_spread`` stands in for the interquartile range where that is smaller. Many signals are 0 in
    nearly all documents, and the first stray symbol should not count as an outlier.
    """

    name: str
    sql: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols / n_words", 0.04),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words / n_words", 0.08),
    Signal("doubled_words", "n_doubled_words / n_words", 0.08),
)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has more than once."""
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def repeated_starts(in_order: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            return own["words"].isin(
                get(in_order, place - 1)["words"], get(in_order, place + 1)["words"]
            )

        return sort_array(F.filter(in_order, has_twin)["start"])

    def covered(found: Column) -> Column:
        new_words = transform(
            found, lambda start, n: least(start - get(found, n - 1), lit(WINDOW_WORDS))
        )
        return aggregate(new_words, lit(0), lambda total, count: total + count)

    windows = transform(
        starts,
        lambda at: struct(concat_ws(" ", window(at)).alias("words"), at.alias("start")),
    )
    # Hashes show cheaply that most texts repeat nothing. Only the others have their windows sorted.
    distinct_hashes = size(
        array_distinct(transform(starts, lambda start: xxhash64(window(start))))
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(distinct_hashes > size(words) - WINDOW_WORDS, 0)
        .otherwise(once(once(sort_array(windows), repeated_starts), covered))
    )


def _group_columns(docs: DataFrame) -> list[str]:
    return [name for name in ("lang", "source") if name in docs.columns]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc``, ``lang``, ``source`` and the counts that the rules rest on, for each whole text.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines with a word, ``n_dup_lines``
    those of them that equal an earlier one, and ``n_doubled_words`` the words equal to the one before.
    """
    text = text_or_empty()
    parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    present = _group_columns(docs)
    group = [
        (col(c) if c in present else lit(None)).cast("string").alias(c)
        for c in ("lang", "source")
    ]
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_doubled_words": size(
            F.filter("words", lambda word, place: word == get("words", place - 1))
        ),
    }
    # Behind a generator, the text is split once rather than wherever its parts are used.
    split = docs.select(doc_key(*present), *group, "text", inline(array(parts)))
    return split.select(
        "doc",
        "lang",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _compute_outlier_bounds(
    statistics: DataFrame, signals: Sequence[Signal], reach: float, prior_texts: float
) -> DataFrame:
    """Each signal's ``low`` and ``high`` for each ``group`` of a language and a source."""
    sketches = [
        percentile_approx(expr(s.sql), [0.25, 0.75], SKETCH_ACCURACY) for s in signals
    ]
    quartiles = flatten(array(*sketches)).alias("quartiles")
    level = bit_count(grouping_id()).alias("level")
    groups = stored(
        statistics.rollup("lang", "source").agg(
            level, F.count("*").alias("n"), quartiles
        )
    )

    def drawn_towards(parent: Column) -> Column:
        share = col("n") / (col("n") + prior_texts)
        return zip_with(
            "quartiles", parent, lambda own, wider: wider + share * (own - wider)
        )

    def fence(place: int, signal: Signal) -> Column:
        lower = col("quartiles")[2 * place]
        upper = col("quartiles")[2 * place + 1]
        margin = reach * greatest(upper - lower, lit(signal.least_spread))
        low = lower - margin if signal.two_sided else lit(float("-inf"))
        return struct(low.alias("low"), (upper + margin).alias("high")).alias(
            signal.name
        )

    language = struct("lang").alias("language")
    languages = groups.filter("level = 1").withColumn(
        "overall", groups.filter("level = 2").select("quartiles").scalar()
    )
    languages = languages.select(
        language, drawn_towards(col("overall")).alias("of_language")
    )
    return (
        groups.filter("level = 0")
        .select("*", language)
        .join(languages, "language")
        .select(
            struct("lang", "source").alias("group"),
            drawn_towards(col("of_language")).alias("quartiles"),
        )
        .select(
            "group",
            struct(*(fence(*numbered) for numbered in enumerate(signals))).alias(
                "fences"
            ),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    reach: float = 3.0,
    prior_texts: float = 20,
) -> DataFrame:
    """One row per input row: ``doc_id``, its ``text_statistics``, ``base_failed``, ``outliers`` and ``kept``.

    A text fails the base rules with under 20 words, or over 30% of them in repeated windows. All other
    texts set the thresholds: ``reach`` interquartile ranges beyond the quartiles. A group's quartiles are
    averaged with its language's, which weigh as much as ``prior_texts`` texts, and those likewise with the
    corpus's. So a small group mostly follows the wider one, and there is no size at which the rule changes.
    ``outliers`` names the signals beyond their thresholds. A value right on one passes.

    A null, empty or blank text has no words and fails the base rules. Texts of any length are measured
    whole. A null or absent language or source is a group like any other. Null ids and repeated rows are
    judged like other rows. Other columns are ignored, and an empty table gives no rows.
    """
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    statistics = stored(text_statistics(docs)).withColumn("base_failed", base_failed)
    fences = materialize_lookup(
        _compute_outlier_bounds(
            statistics.filter("NOT base_failed"), signals, reach, prior_texts
        )
    )
    judged = statistics.withColumn("group", struct("lang", "source")).join(
        fences, "group", "left"
    )
    limits = col("fences")
    beyond = [
        when(
            ~expr(s.sql).between(limits[s.name]["low"], limits[s.name]["high"]), s.name
        )
        for s in signals
    ]
    outliers = when(col("base_failed"), array()).otherwise(
        array_compact(array(*beyond))
    )
    return judged.select(
        "doc.doc_id", *statistics.columns, outliers.alias("outliers")
    ).withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """The rows, with all their columns, that ``judge_quality`` keeps under these settings."""
    rejected = (
        evaluate_quality(docs, **settings).filter("NOT kept").select("doc").distinct()
    )
    return join_with_lookup(
        wrap_rows(docs, *_group_columns(docs)), rejected, "doc", "left_anti"
    ).select("row.*")
