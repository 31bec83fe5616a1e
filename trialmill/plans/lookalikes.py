"""Similarity search for duplicate registrations and closed trials comparable to ongoing ones."""

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    asc,
    avg,
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc_nulls_last,
    explode,
    floor,
    get,
    greatest,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from trialmill.domain import AREA
from trialmill.functions.arrays import map_sliding_windows
from trialmill.functions.text import WORD_CHARACTER, words
from trialmill.functions.trials import (
    condition_names,
    enrollment_bucket,
    is_closed,
    is_ongoing,
    is_stopped,
    stop_reason_category,
)
from trialmill.operators.joins import lookup_join, tiled_join
from trialmill.operators.matching import find_top_matches, facet_key
from trialmill.operators.overlaps import TILE_ROWS, SetIntersections, compare_in_tiles
from trialmill.operators.rows import top_per_key
from trialmill.operators.set_similarity import find_similar_pairs
from trialmill.sources.scratch import (
    materialize,
    materialize_steps,
    short_lived_shuffles,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONDITION_LEVELS = ["other area", "same area", "shared condition", "same conditions"]
_DESIGN_LEVELS = ["other phase", "same phase", "same phase and size"]
# Weights of title, conditions and design in the similarity score.
_TITLE_WEIGHT = 0.45
_CONDITION_WEIGHT = 0.4
_DESIGN_WEIGHT = 0.15
# Each term is bit-packed into a long: its weight, an ID of this many bits, then a can-match flag.
_NUMBER_BITS = 47
# Number of most frequent terms looked up locally in each task; the rest are resolved by a join.
FREQUENT_TERMS = 20_000
# Minimum weight of a rare term, one that appears in at most 1 in 200 titles.
_RARE_TERM_MIN_WEIGHT = 5_300
# Bucket width for grouping titles by the weight of their rare terms.
_BAND_WEIGHT = 3_000
# Tolerance applied to bounds so that rounding errors never prune a tie.
_EPSILON = 1e-5
_PAIRS_AT_ONCE, _STRIPES = 1 << 20, 64
_MATCHES_SCHEMA = (
    "seeker string, nct_id string, ended date, shared long, either long,"
    " shared_title_terms int, conditions int, design int, is_last boolean"
)


def double_registrations(trials: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Find all pairs of trials from the same sponsor whose titles share most word trigrams.

    The sponsor is hashed into every trigram, which prevents cross-sponsor matches without
    using the sponsor as a blocking key.
    """
    trigrams = map_sliding_windows(
        col("words"), 3, lambda *tokens: xxhash64("seed", *tokens)
    )
    titles = (
        trials.dropna(subset=["nct_id", "lead_sponsor", "brief_title"])
        .withColumns(
            {"words": words(col("brief_title")), "seed": xxhash64("lead_sponsor")}
        )
        .select("nct_id", "lead_sponsor", trigrams.alias("triples"))
    )
    return find_similar_pairs(titles, "nct_id", "triples", min_similarity).selectExpr(
        "a.nct_id AS nct_id_a", "b.nct_id AS nct_id_b", "a.lead_sponsor", "similarity"
    )


def comparable_closed_trials(
    trials: DataFrame, limit: int = 5, *, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the most similar closed trials and their outcomes for each ongoing trial.

    `similarity` is a weighted score from 0 to 1 over title, conditions and design.
    `title_similarity` is the IDF-weighted Jaccard similarity of the title terms. Ties are broken
    by latest completion date, then lowest ID. `comparable_stop_rate` is computed over the matches
    returned for each trial.

    Three exact search passes cover pairs that share a condition, a rare title term, or neither.
    The `limit`-th best similarity so far is a threshold, and each pass prunes candidates that
    can't reach it. Pairs are scored within tiles, so `tile_rows` affects only speed and memory.
    """
    spark = trials.sparkSession
    outcomes = {
        "comparable_status": col("overall_status"),
        "comparable_terminated_flag": col("terminated_flag"),
        "comparable_stop_reason": when(is_stopped(), stop_reason_category()),
        "comparable_duration_months": col("duration_months"),
    }
    condition_hashes = transform(
        coalesce(condition_names(), array()), lambda name: xxhash64(name)
    )
    # Keep hyphenated words, such as drug codes, as single tokens.
    pattern = lit(f"{WORD_CHARACTER}[{WORD_CHARACTER}-]*")
    terms = array_distinct(regexp_extract_all(lower("brief_title"), pattern, 0))
    features = trials.filter(
        (is_closed() | is_ongoing()) & col("nct_id").isNotNull()
    ).select(
        "nct_id",
        is_closed().alias("is_closed"),
        col("completion_date_parsed").alias("ended"),
        sort_array(condition_hashes).alias("names"),
        xxhash64(lit("area"), AREA).alias("area"),
        xxhash64(lit("phase"), "phase_clean").alias("phase"),
        xxhash64("phase_clean", lit("size"), enrollment_bucket()).alias("design"),
        struct(*[value.alias(name) for name, value in outcomes.items()]).alias(
            "ending"
        ),
        transform(coalesce(terms, array()), lambda term: xxhash64(term)).alias("terms"),
    )

    def build_matches() -> DataFrame:
        profiles = materialize_steps(
            spark, "profiles", partial(_with_term_weights, features)
        )
        ranked = materialize_steps(
            spark, "ranked", partial(_search_top_matches, profiles, limit, tile_rows)
        )
        return lookup_join(
            ranked, profiles.filter("is_closed").select("nct_id", "ending"), ["nct_id"]
        )

    with short_lived_shuffles(spark):
        matches = materialize_steps(spark, "matches", build_matches)
    stop_rate = avg("ending.comparable_terminated_flag").over(
        Window.partitionBy("seeker")
    )
    return matches.withColumn("comparable_stop_rate", stop_rate).select(
        col("seeker").alias("nct_id"),
        "match_rank",
        col("nct_id").alias("comparable_nct_id"),
        _match_similarity().alias("similarity"),
        _safe_divide("shared", "either").alias("title_similarity"),
        "shared_title_terms",
        get(lit(_CONDITION_LEVELS), "conditions").alias("condition_match"),
        get(lit(_DESIGN_LEVELS), "design").alias("design_match"),
        "ending.*",
        "comparable_stop_rate",
    )


def _with_term_weights(profiles: DataFrame) -> DataFrame:
    """Weight `terms` by IDF and keep those used by both ongoing and closed trials, rarest first.

    `total` is the weight of all title terms; `common` is the weight of the retained non-rare terms.
    """
    profiles = materialize(profiles, "profiles")
    postings = profiles.select("nct_id", "is_closed", explode("terms").alias("term"))
    idf_weight = ceil(1_000 * log1p(profiles.count() / count("*")))
    can_match = (bool_or("is_closed") & ~bool_and("is_closed")).cast("long")
    code = shiftleft(idf_weight, _NUMBER_BITS + 1) + can_match
    # monotonically_increasing_id uses the lower 33 bits for the row number within a partition.
    codes = (
        postings.groupBy("term")
        .agg(code.alias("code"))
        .coalesce(1 << _NUMBER_BITS - 33)
    )
    code_with_id = col("code") + 2 * monotonically_increasing_id()
    codes = materialize(codes.withColumn("code", code_with_id), "terms")
    frequent = materialize(
        codes.orderBy("code").limit(FREQUENT_TERMS), "frequent-terms"
    )
    lookup = frequent.toArrow()

    def encode_frequent_terms(terms: pa.Array) -> pa.Array:
        indices = pc.index_in(terms.values, lookup["term"])
        return pa.ListArray.from_arrays(
            terms.offsets, lookup["code"].take(indices).combine_chunks()
        )

    infrequent = lookup_join(
        postings.join(broadcast(frequent), "term", "anti"), codes, ["term"], "left"
    )
    infrequent = infrequent.groupBy("nct_id").agg(collect_set("code").alias("others"))
    infrequent = materialize(infrequent, "other-terms")
    frequent_codes = array_compact(
        arrow_udf(encode_frequent_terms, "array<long>")("terms")
    )
    encoded = profiles.withColumn("terms", frequent_codes).join(
        infrequent, "nct_id", "left"
    )
    matchable = sort_array(F.filter("terms", lambda term: term % 2 == 1), asc=False)
    return (
        encoded.withColumn("terms", concat("terms", coalesce("others", array())))
        .withColumns({"total": _total_weight(col("terms")), "terms": matchable})
        .withColumn(
            "common", _total_weight(F.filter("terms", lambda term: ~_is_rare(term)))
        )
        .drop("others")
    )


def _search_top_matches(profiles: DataFrame, limit: int, tile_rows: int) -> DataFrame:
    """Return the top `limit` closed trials (`offers`) for each ongoing trial (`seeker`).

    Rows follow `_MATCHES_SCHEMA`, with `match_rank` instead of `is_last`.
    """
    spark, results = profiles.sparkSession, []
    offers, seekers = profiles.filter("is_closed"), profiles.filter("NOT is_closed")
    seekers = seekers.drop("ended", "ending").withColumn("floor", lit(0.0))

    def score_candidates(
        block_fn, seekers: DataFrame, match_key: Column, level: int
    ) -> DataFrame:
        left, right = block_fn(seekers, offers)
        columns = [
            "key",
            "nct_id",
            match_key.alias("kin"),
            "phase",
            "design",
            "total",
            "terms",
        ]
        left = left.select(*columns, "floor")
        right = right.select(*columns, "ended")
        score_tile = partial(_top_matches_per_tile, level=level, limit=limit)
        return compare_in_tiles(
            left, right, "nct_id", score_tile, _MATCHES_SCHEMA, tile_rows
        )

    # Later passes underestimate pairs that share a condition, but the first pass covers those.
    for block_fn, match_key, level in (
        (
            _block_by_condition,
            xxhash64("names"),
            _CONDITION_LEVELS.index("shared condition"),
        ),
        (_block_by_rare_term, col("area"), 0),
        (partial(_block_by_attributes, limit=limit), col("area"), 0),
    ):
        if results:
            thresholds = (
                results[-1].filter("is_last").select("seeker", _match_similarity())
            )
            seekers = _with_score_thresholds(seekers, thresholds)
            seekers = materialize(
                seekers.filter(_can_reach_threshold(_total_weight(col("terms")))),
                "seekers",
            )
        run_pass = partial(score_candidates, block_fn, seekers, match_key, level)
        results.append(materialize_steps(spark, "found", run_pass))

    pairs = reduce(DataFrame.union, results).drop("is_last")
    pairs = (
        pairs.repartition("seeker")
        .groupBy(*pairs.drop("conditions").columns)
        .agg(F.max("conditions").alias("conditions"))
    )
    order = [_match_similarity().desc(), *_latest_first()]
    return top_per_key(pairs, ["seeker"], order, limit, "match_rank")


def _with_score_thresholds(seekers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Raise each ongoing trial's `floor` to its maximum in `thresholds` (ID, similarity rows)."""
    max_scores = (
        thresholds.toDF("nct_id", "new")
        .groupBy("nct_id")
        .agg(F.max("new").alias("new"))
    )
    joined = seekers.drop("names").join(max_scores, "nct_id", "left")
    return joined.withColumn("floor", greatest("floor", "new")).drop("new")


def _block_by_condition(seekers: DataFrame, offers: DataFrame) -> list[DataFrame]:
    """Explode both sides to one blocking `key` per condition."""
    return [side.withColumn("key", explode("names")) for side in (seekers, offers)]


def _block_by_rare_term(seekers: DataFrame, offers: DataFrame) -> list[DataFrame]:
    """Emit a blocking `key` on both sides per rare term that could be a match's rarest shared term.

    Prefix filtering: the overlap is limited to that term and more frequent ones, so their
    combined weight must be enough to reach the threshold.
    """

    def is_in_prefix(_: Column, index: Column) -> Column:
        return _can_reach_threshold(
            _total_weight(F.slice("terms", index + 1, size("terms")))
        )

    rare_terms = F.filter("terms", _is_rare)
    keys = explode(F.filter(rare_terms, is_in_prefix))
    return [
        seekers.withColumn("key", keys),
        offers.withColumn("key", explode(rare_terms)),
    ]


def _block_by_attributes(
    seekers: DataFrame, offers: DataFrame, limit: int
) -> list[DataFrame]:
    """Key closed trials by block, and ongoing trials by each block they may match on common terms.

    Closed trials in a block share an area, a design and a bucket of residual title weight (`rest`).
    """
    attributes = ["area", "phase", "design"]
    residual = col("total") - col("common")
    offers = offers.withColumn(
        "key", xxhash64(*attributes, floor(residual / _BAND_WEIGHT))
    )
    blocks = offers.groupBy("key", *attributes).agg(F.min(residual).alias("rest"))
    blocks = materialize(
        blocks.select("key", struct("rest", *attributes).alias("cell")), "cells"
    )
    seekers = seekers.filter(_can_reach_threshold(col("common")))
    thresholds = _compute_attribute_thresholds(
        seekers.filter(_can_reach_threshold(lit(0))), offers, limit
    )
    seekers = materialize(_with_score_thresholds(seekers, thresholds), "seekers")

    sizes = {"n_left": lit(seekers.count() or 1), "n_right": lit(blocks.count() or 1)}
    probes = tiled_join(seekers.withColumns(sizes), blocks.withColumns(sizes), [])
    area, phase, design = (
        (col(name) == col("cell")[name]).cast("int") for name in attributes
    )
    max_title_score = _safe_divide("common", col("total") + col("cell.rest"))
    upper_bound = _similarity(max_title_score, area, phase + design)
    return [
        materialize(probes.filter(upper_bound + _EPSILON >= col("floor")), "visits"),
        offers,
    ]


def _compute_attribute_thresholds(
    seekers: DataFrame, offers: DataFrame, limit: int
) -> DataFrame:
    """Return a score per `seeker` that `limit` closed trials reach on area and design alone."""
    facets = {
        "area": array(facet_key(0), facet_key(1, "area")),
        "plan": array(
            facet_key(0), facet_key(1, "plan.phase"), facet_key(2, "plan.design")
        ),
    }
    attributes = "area", struct("phase", "design").alias("plan")
    latest = top_per_key(offers, ["area", "design"], _latest_first(), limit, "place")
    latest = materialize(latest.select("nct_id", "ended", *attributes), "latest")
    seekers = seekers.select(col("nct_id").alias("seeker"), *attributes)
    matches = find_top_matches(seekers, latest, facets, _latest_first(), limit)
    min_score = F.min(_similarity(lit(0.0), col("area"), col("plan")))
    return matches.groupBy("seeker").agg(when(count("*") == limit, min_score))


def _top_matches_per_tile(
    seekers: pa.Table, offers: pa.Table, level: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield each ongoing trial's top `limit` matches within its tile that reach its `floor`.

    Batches follow `_MATCHES_SCHEMA`. The condition match level is `level`, or one higher when
    the `kin` values are equal.
    """
    offers = offers.sort_by([("ended", "descending"), ("nct_id", "ascending")])
    attributes = ["tile", "kin", "phase", "design"]
    sides = seekers, offers
    a, b = (
        {name: side[name].to_numpy() for name in [*attributes, "total"]}
        for side in sides
    )
    # Weight sums are integers, so choose a dtype that represents them exactly.
    dtype = np.float32 if a["total"].max() + b["total"].max() < 2**24 else np.float64
    terms_a, terms_b = (side["terms"].combine_chunks() for side in sides)
    title_overlaps = SetIntersections(
        terms_a,
        terms_b,
        (terms_a.flatten().to_numpy() >> _NUMBER_BITS + 1).astype(dtype),
    )
    # The same-tile bonus outweighs everything else, keeping cross-tile pairs below any threshold.
    weights = np.array(
        [2, _similarity(0, 1, 0), _similarity(0, 0, 1), _similarity(0, 0, 1)]
    )
    attribute_lists = [
        _to_list_array([side[name] for name in attributes]) for side in (a, b)
    ]
    bonuses = SetIntersections(
        *attribute_lists, np.tile(weights / _TITLE_WEIGHT, len(seekers)).astype(dtype)
    )
    thresholds = (
        seekers["floor"].to_numpy() - _similarity(0, level, 0) + weights[0]
    ) / _TITLE_WEIGHT
    total_a = np.maximum(a["total"], 1).astype(dtype)
    total_b = b["total"].astype(dtype)

    results = []
    batch_size = max(_PAIRS_AT_ONCE // len(offers), 1)
    for start in range(0, len(seekers), batch_size):
        end = min(start + batch_size, len(seekers))
        overlap = title_overlaps.weights(start, end)
        scores = total_b - overlap
        scores += total_a[start:end, None]
        np.divide(overlap, scores, out=scores)
        scores += bonuses.weights(start, end)
        cutoffs = (
            np.maximum(thresholds[start:end], _top_k_lower_bound(scores, limit))
            - _EPSILON
        )
        flat_indices = np.flatnonzero(scores >= cutoffs.astype(dtype)[:, None])

        left, right = start + flat_indices // len(offers), flat_indices % len(offers)
        overlap = overlap.reshape(-1)[flat_indices].astype(np.int64)
        union = a["total"][left] + b["total"][right] - overlap
        same_key, phase, design = (
            np.int32(a[name][left] == b[name][right]) for name in attributes[1:]
        )
        conditions, design = level + same_key, phase + design
        order = np.lexsort(
            (-_similarity(overlap / np.maximum(union, 1), conditions, design), left)
        )
        ranks = np.arange(1, len(left) + 1) - left.searchsorted(left)
        top_k = order[ranks <= limit]
        columns = [
            column[top_k]
            for column in (left, right, overlap, union, conditions, design)
        ]
        results.append([*columns, ranks[ranks <= limit] == limit])

    left, right, overlap, union, *other_cols = map(np.concatenate, zip(*results))
    trial_cols = (
        seekers["nct_id"].take(left),
        offers["nct_id"].take(right),
        offers["ended"].take(right),
    )
    n_terms = title_overlaps.counts(left, right).astype(np.int32)
    names = [field.split()[0] for field in _MATCHES_SCHEMA.split(",")]
    yield from pa.table(
        [*trial_cols, overlap, union, n_terms, *other_cols], names
    ).to_batches()


def _to_list_array(columns: list[np.ndarray]) -> pa.ListArray:
    values = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(columns)), values)


def _top_k_lower_bound(scores: np.ndarray, limit: int) -> np.ndarray | float:
    """Return a lower bound on each row's `limit`-th best score, using column stripe maxima."""
    n_stripes = min(max(_STRIPES, limit), scores.shape[1])
    if n_stripes < limit:
        return 0.0
    striped = scores[:, scores.shape[1] % n_stripes :].reshape(
        len(scores), -1, n_stripes
    )
    return np.sort(striped.max(axis=1))[:, -limit]


def _latest_first() -> list[Column]:
    return [desc_nulls_last("ended"), asc("nct_id")]


def _term_weight(term: Column) -> Column:
    return shiftright(term, _NUMBER_BITS + 1)


def _is_rare(term: Column) -> Column:
    return _term_weight(term) >= _RARE_TERM_MIN_WEIGHT


def _total_weight(terms: Column) -> Column:
    return aggregate(
        terms, lit(0).cast("long"), lambda acc, term: acc + _term_weight(term)
    )


def _safe_divide(part: str | Column, whole: str | Column) -> Column:
    return zeroifnull(try_divide(part, whole))


def _can_reach_threshold(overlap: Column) -> Column:
    """Check whether this weighted title overlap could reach `floor` without a shared condition."""
    levels = _CONDITION_LEVELS.index("same area"), len(_DESIGN_LEVELS) - 1
    return _similarity(_safe_divide(overlap, "total"), *levels) + _EPSILON >= col(
        "floor"
    )


def _match_similarity() -> Column:
    return _similarity(
        _safe_divide("shared", "either"), col("conditions"), col("design")
    )


def _similarity(title, conditions, design):
    """Compute the weighted score. Shared by columns, arrays and scalars for identical rounding."""
    return (
        _TITLE_WEIGHT * title
        + _CONDITION_WEIGHT * (conditions / (len(_CONDITION_LEVELS) - 1))
        + _DESIGN_WEIGHT * (design / (len(_DESIGN_LEVELS) - 1))
    )
