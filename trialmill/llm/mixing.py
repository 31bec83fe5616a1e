"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a target of 1.6 times its size contributes one guaranteed copy of every document, plus
a sample for the remaining 0.6. Each document has its own inclusion probability, and these sum to
the sample size. Documents are ranked by random odds divided by inclusion odds, and exactly that
many are selected, starting from the lowest ratio.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trialmill.llm.columns import unique_column_name, with_struct_fields, join_as_struct
from trialmill.llm.sampling import hash_uniform
from trialmill.operators.ordering import with_running_totals_by_range
from trialmill.sources.scratch import materialize, materialize_steps

_DECISION_FIELDS = ["size", "source_size", "target", "taken", "copies", "chance"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    numbered = with_running_totals_by_range(
        sources, [], col("source").asc_nulls_last(), ["one"]
    )
    index = ((col("running_one") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, cycle))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float = 1.0,
    max_copies: int = 4,
    preference: Column | None = None,
    tolerance: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each row to include in the mix.

    The total budget, `total_share` times the sum of `size`, is split across sources by their
    `weight` in `weights`. Each `target` is capped at `max_copies` times the `source_size`, and the
    excess is redistributed to the other sources. A row's inclusion probability (`chance`) increases
    with its `preference`, a score from 0 to 1 that by default favours longer documents over
    fragments. If a source is so small that its sample misses the target by more than the relative
    `tolerance`, the sample size gets the smallest adjustment that best meets the target. `taken` is
    copies times size. Sampling hashes `seed`, `doc_id` and size, so it is deterministic.

    A null source is treated like any other, and a source without a positive weight contributes
    nothing. A null size or preference counts as 0. Rows with the same id and size tie and are
    sampled together. The added columns overwrite existing columns of the same name; all rows and
    other columns pass through.
    """
    size = coalesce(size.cast("long"), lit(0))
    doc_hash = xxhash64(lit(seed), "doc_id")
    score = (
        lit(None)
        if preference is None
        else _clamp_to_unit_interval(coalesce(preference, lit(0)))
    )
    unit = struct(
        size.alias("size"), doc_hash.alias("lot"), score.cast("double").alias("liking")
    )

    def build_quotas() -> DataFrame:
        units = materialize(
            docs.select(col("source").alias("source"), unit.alias("unit")), "mix"
        )
        return _with_rank_cutoffs(
            units, _compute_quotas(units, weights, total_share, max_copies), tolerance
        )

    quota_col = unique_column_name(docs, "_quota")
    unit_col = unique_column_name(docs, "_unit")
    quotas = materialize_steps(docs.sparkSession, "quotas", build_quotas)
    joined = join_as_struct(
        docs.withColumn(unit_col, unit), quotas, "source", quota_col
    )
    return with_struct_fields(
        joined,
        _build_sampling_decision(col(unit_col), col(quota_col)),
        _DECISION_FIELDS,
    ).drop(quota_col, unit_col)


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, **options
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated as many times as `plan_mix` specifies."""
    row_col = unique_column_name(docs, "_row")
    plan = plan_mix(docs.withColumn(row_col, struct("*")), weights, size, **options)
    return plan.select(inline(array_repeat(row_col, col("copies").cast("int"))))


def _clamp_to_unit_interval(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))


def _compute_quotas(
    units: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute per-source sizes and `target`, split into `whole` copies and a sampled `fraction`."""
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sizes = units.groupBy("source").agg(
        F.sum("unit.size").alias("source_size"), count("*").alias("n_docs")
    )
    weight = greatest(col("match.weight").cast("double"), lit(0.0))
    sources = join_as_struct(sizes, weights, "source", "match").withColumn(
        "weight", weight
    )
    sources = materialize(sources.drop("match"), "sources")

    cap = col("source_size") * max_copies
    target_per_weight = _solve_target_per_weight(sources, cap, total_share)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    quotas = sources.withColumn(
        "target", least(cap, col("weight") * target_per_weight)
    ).withColumns({"whole": floor(rate), "fraction": rate - floor(rate)})

    preference = _preference_score(col("unit"), col("quota"))
    size = col("unit.size")
    quota_stats = (
        join_as_struct(units, quotas, "source", "quota")
        .groupBy("quota")
        .agg(
            F.sum(preference).alias("sum"),
            try_divide(F.sum(preference * size), F.sum(size)),
        )
        .toDF("quota", "sum_liking", "mean_liking")
        .select(
            "quota.*",
            "sum_liking",
            coalesce("mean_liking", lit(0.0)).alias("mean_liking"),
        )
    )
    unweighted_mean = col("sum_liking") / col("n_docs")
    expected_rows = col("n_docs") * _inclusion_probability(
        unweighted_mean, struct("fraction", "mean_liking")
    )
    return materialize(
        quota_stats.withColumn("sample_size", F.round(expected_rows)), "quotas"
    )


def _solve_target_per_weight(
    sources: DataFrame, cap: Column, total_share: float
) -> float:
    """Solve for the target size per unit of weight for sources below their cap."""
    target_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * target_per_weight)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (total_share * total_size - capped_size)
                / uncapped_weight
            )
            <= target_per_weight
        ):
            return target_per_weight
        target_per_weight = next_estimate


def _preference_score(unit: Column, quota: Column) -> Column:
    size_score = try_divide(
        unit["size"], unit["size"] + quota["source_size"] / quota["n_docs"]
    )
    return coalesce(unit["liking"], size_score, lit(0.0))


def _inclusion_probability(preference: Column, quota: Column) -> Column:
    """Return a probability below 1 that samples `fraction` of the source's size in expectation."""
    fraction = quota["fraction"]
    return fraction + fraction * (1 - fraction) * (preference - quota["mean_liking"])


def _sampling_rank(unit: Column, quota: Column) -> Column:
    """Return random odds divided by inclusion odds, or null if there is nothing to sample."""
    uniform = hash_uniform(unit["lot"], unit["size"])
    probability = _inclusion_probability(_preference_score(unit, quota), quota)
    return try_divide(uniform * (1 - probability), (1 - uniform) * probability)


def _with_rank_cutoffs(
    units: DataFrame, quotas: DataFrame, tolerance: float
) -> DataFrame:
    """Add `cut` to each quota: the rank of the last sampled row, or null for an empty sample."""
    ranked = (
        join_as_struct(units, quotas, "source", "quota")
        .groupBy("source", _sampling_rank(col("unit"), col("quota")).alias("rank"))
        .agg(count("*").alias("rows"), F.sum("unit.size").alias("size"))
        .filter(col("rank").isNotNull())
    )
    candidate_cutoffs = with_running_totals_by_range(
        ranked, ["source"], "rank", ["rows", "size"]
    ).unionByName(
        quotas.selectExpr("source", "0L AS running_rows", "0L AS running_size"),
        allowMissingColumns=True,
    )
    quota = col("quota")
    error = F.abs(
        col("running_size") + quota["whole"] * quota["source_size"] - quota["target"]
    )
    sort_key = struct(
        greatest(error, tolerance * quota["target"]),
        F.abs(col("running_rows") - quota["sample_size"]),
        "running_rows",
    )
    by_quota = join_as_struct(candidate_cutoffs, quotas, "source", "quota").groupBy(
        "quota"
    )
    return by_quota.agg(min_by("rank", sort_key).alias("cut")).select("quota.*", "cut")


def _build_sampling_decision(unit: Column, quota: Column) -> Column:
    is_sampled = coalesce(_sampling_rank(unit, quota) <= quota["cut"], lit(False))
    copies = quota["whole"] + is_sampled.cast("long")
    probability = _inclusion_probability(_preference_score(unit, quota), quota)
    size = unit["size"]
    values = [
        size,
        quota["source_size"],
        quota["target"],
        copies * size,
        copies,
        probability,
    ]
    return struct(*[value.alias(name) for name, value in zip(_DECISION_FIELDS, values)])
