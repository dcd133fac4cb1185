"""Resample sources to target sizes with pivotal sampling, using only DataFrame functions.

A source with a sampling rate of 1.4 contributes every document once, plus a second copy with probability
0.4. Independent Bernoulli draws would miss the target by a random amount. Pivotal sampling instead shifts
expected word count between two undecided documents until one is selected or rejected, preserving both the
total and each inclusion probability. The undecided one is then paired with the next document. This runs as
a tree aggregation: each small group passes its undecided document to the next level, so even a large source
is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nvl2,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from optionbook.llm.documents import WORD, doc_key, wrap_rows, text_or_empty
from optionbook.llm.frames import materialize_lookup, stored, uniform, with_prefix_sum

FAN_IN = 256

Weights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        weight_map = map_from_arrays(
            lit(names).cast("array<string>"),
            lit([float(weights[name]) for name in names]).cast("array<double>"),
        )
        weight = nvl2(
            "source.name",
            try_element_at(weight_map, "source.name"),
            lit(float(weights.get(None, 0))),
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered = with_prefix_sum(
        sources, "number", lit(1), [asc_nulls_last("source.name")]
    )
    weight_array = lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(col("number") % len(weights)).cast("int")]
    ).drop("number")


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no more sources reach their cap."""
    cap = col("source_size").cast("double") * max_copies
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * words_per_weight)
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * float(scale)
                - F.sum(when(is_capped, cap).otherwise(0.0))
            ).alias("budget"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = totals.budget / totals.weight
        n_capped = totals.n_full


def _pivotal_sampling_step(state: Column, other: Column) -> Column:
    """Run one pivotal step on the undecided document and the next. ``mass`` is inclusion probability times size."""
    pivot = state["held"]
    total_mass = pivot["mass"] + other["mass"]
    gain = least(pivot["size"] - pivot["mass"], other["mass"])
    loss = least(pivot["mass"], other["size"] - other["mass"])

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        is_selected = total_mass >= recipient["size"]
        remaining_mass = when(is_selected, total_mass - recipient["size"]).otherwise(
            total_mass
        )
        undecided = (
            when(is_selected, donor)
            .otherwise(recipient)
            .withField("mass", remaining_mass)
        )
        selected = when(
            is_selected, array_append(state["won"], recipient["unit"])
        ).otherwise(state["won"])
        return struct(undecided.alias("held"), selected.alias("won"))

    return when(
        other["coin"] * (gain + loss) < loss, transfer_mass(pivot, other)
    ).otherwise(transfer_mass(other, pivot))


def _sample_extra_copies(
    units: DataFrame, max_source_units: int, seed: int
) -> DataFrame:
    """Select the units that get an extra copy. Each needs a ``source``, ``key``, ``size``, ``mass`` and ``group``."""
    selected_dfs, group_span = [], 1
    while not selected_dfs or group_span < max_source_units:
        random_draw = uniform("key", lit(seed), lit(len(selected_dfs))).alias("coin")
        groups = units.groupBy(
            "source", expr(f"group div {FAN_IN}").alias("group")
        ).agg(
            sort_array(
                collect_list(struct("key", "unit", "size", "mass", random_draw))
            ).alias("members")
        )
        initial_state = struct(
            col("members")[0].alias("held"), array().cast("array<long>").alias("won")
        )
        final_state = aggregate(
            F.slice("members", 2, size("members")),
            initial_state,
            _pivotal_sampling_step,
        )
        level_df = stored(groups.select("source", "group", inline(array(final_state))))
        selected_dfs.append(level_df.select(explode("won").alias("unit")))
        units = level_df.select("source", "group", "held.*")
        group_span = group_span * FAN_IN
    # The last undecided document in each source cannot be paired, so round it whichever way is closer to the target.
    return reduce(
        DataFrame.union, selected_dfs, units.filter("2 * mass >= size").select("unit")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``scale`` times the total word count is allocated to sources by weight. Each source is capped
    at ``max_copies`` times its word count, and the excess is redistributed to the others. ``weights`` is either
    a mapping by source name, defaulting to 0, or a sequence assigned round-robin in name order, with the null
    source last. Each source's sampled word count is within half a document of its target. Sampling is
    hash-based, so reruns are deterministic.

    Returns one row per input row: ``doc``, ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    the source's ``target``, ``copies`` and the sampled word count ``taken``. Null, empty or blank texts have
    size 0 and are never sampled. Long texts are never truncated. Duplicate rows are sampled as one unit, and
    a null id is treated like any other id. Other columns are ignored, and empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, scale, max_copies) < 0:
        raise ValueError(
            "Weights are needed, and no weight, scale or limit may be negative"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    source = struct(col("source").cast("string").alias("name")).alias("source")
    units = (
        docs.select(doc_key("source"), source, word_count)
        .groupBy("doc", "source", "size")
        .count()
    )
    units = stored(units.withColumn("unit", monotonically_increasing_id()))
    sources = units.groupBy("source").agg(
        expr("sum(size * count) AS source_size"), count("*").alias("n_units")
    )
    sources = stored(_with_weights(sources, weights))
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    units_with_rate = units.join(
        materialize_lookup(_with_targets(sources, scale, max_copies)), "source"
    ).withColumn("rate", rate)

    hash_key = xxhash64("doc", lit(seed))
    unit_words = expr("double(size * count)")
    undecided = units_with_rate.filter("rate % 1 > 0").select(
        "source",
        "unit",
        hash_key.alias("key"),
        unit_words.alias("size"),
        (unit_words * (col("rate") % 1)).alias("mass"),
        pmod(hash_key, "n_units").alias("group"),
    )
    extra_copies = _sample_extra_copies(
        undecided, sources.agg(F.max("n_units")).first()[0] or 0, seed
    ).withColumn("extra", lit(1))
    return (
        units_with_rate.join(extra_copies, "unit", "left")
        .withColumn("copies", (floor("rate") + zeroifnull("extra")).cast("int"))
        .withColumn("row", explode(sequence(lit(1), "count")))
        .selectExpr(
            *(
                "doc",
                "doc.doc_id",
                "source.name AS source",
                "size",
                "source_size",
                "target",
                "copies",
            ),
            "size * copies AS taken",
        )
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` specifies, preserving all columns and the original id."""
    copies = (
        plan_mix(docs, weights, scale, max_copies, seed)
        .filter("copies > 0")
        .select("doc", "copies")
        .distinct()
    )
    sampled_rows = wrap_rows(docs, "source").join(materialize_lookup(copies), "doc")
    return sampled_rows.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
