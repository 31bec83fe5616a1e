"""Unsupervised topic clustering of the stop reasons that the keyword rules leave unclassified.

Terms and topics are held in DataFrames, so neither is limited in number. All weights are integers
and there is no randomness, so the result doesn't depend on partitioning or cluster size.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    log1p,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trialmill.domain import OTHER_REASON
from trialmill.functions.text import words
from trialmill.operators.components import connected_components
from trialmill.operators.joins import lookup_join
from trialmill.operators.ordering import with_running_totals_by_range
from trialmill.operators.rows import top_per_key
from trialmill.plans.reasons import CATEGORY_COLUMN, classified_stops
from trialmill.sources.scratch import materialize, materialize_steps

NO_TOPIC_LABEL = "(no recurring words)"
_FIXED_POINT_SCALE = 1_000_000
_N_TOP_TERMS = 5


def reason_topics(
    trials: DataFrame, n_topics: int | None = None, min_overlap: float = 0.125
) -> DataFrame:
    """Return each unclassified trial with its topic's id, terms, size and most frequent reason.

    Terms are weighted by how specific they are to unclassified reasons, so phrases common to all
    reasons, such as "stopped early", don't form a topic. Each reason is initially assigned to the
    topic of its highest-weighted term, and each term to the topic that uses it most. A topic with
    at least `min_overlap` of its weight in another's terms is merged into it, until convergence.

    Topics are numbered from 1 by descending size. Topic 0 holds reasons without a topic and, if
    `n_topics` is given, those outside the top `n_topics` topics.
    """
    stops = classified_stops(trials)
    texts = stops.groupBy(
        "why_stopped", (col(CATEGORY_COLUMN) == OTHER_REASON).alias("unclassified")
    )
    texts = texts.count().withColumn("text_id", monotonically_increasing_id())
    texts = materialize(texts, "reasons")
    term_weights = materialize(_compute_term_weights(texts), "uses")
    text_topics = materialize_steps(
        trials.sparkSession, "themes", lambda: _assign_topics(term_weights, min_overlap)
    )

    assigned = texts.filter("unclassified").join(text_topics, "text_id", "left")
    topic_labels = _rank_topics(assigned, n_topics).join(
        _get_topic_terms(term_weights, text_topics), "theme"
    )
    assigned = lookup_join(assigned, topic_labels, ["theme"], "left")
    assigned = materialize(
        assigned.fillna({"topic_id": 0, "topic_terms": NO_TOPIC_LABEL}), "topics"
    )
    example_order = struct(-col("count"), length("why_stopped"), "why_stopped")
    topic_stats = assigned.groupBy("topic_id").agg(
        F.sum("count").alias("topic_trials"),
        min_by("why_stopped", example_order).alias("topic_example"),
    )
    return lookup_join(
        lookup_join(stops, assigned, ["why_stopped"]), topic_stats, ["topic_id"]
    ).select(
        "nct_id",
        "why_stopped",
        "topic_id",
        "topic_terms",
        "topic_trials",
        "topic_example",
    )


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """Distribute each unclassified text's trial count over its recurring terms as `mass`."""
    stop_words = "|".join(StopWordsRemover.loadDefaultStopWords("english"))
    is_uninformative = col("word").rlike(rf"\A(?:\d+|.|{stop_words})\z")
    exploded_word = explode(array_distinct(words(col("why_stopped")))).alias("word")
    text_terms = texts.select("text_id", "unclassified", "count", exploded_word)

    n_unclassified = F.sum(when(col("unclassified"), col("count")).otherwise(0))
    base_rate = texts.agg(n_unclassified / (F.sum("count") + 1)).scalar()
    weights = (
        text_terms.groupBy("word")
        .agg(n_unclassified.alias("inside"), F.sum("count").alias("overall"))
        .withColumn(
            "excess", (col("inside") / col("overall") - base_rate) / (1 - base_rate)
        )
        .filter((col("inside") >= 2) & (col("excess") > 0) & ~is_uninformative)
        .select(
            "word",
            ceil(F.pow("excess", 2) * log1p("inside") * _FIXED_POINT_SCALE).alias(
                "weight"
            ),
        )
    )
    normalized_weight = col("weight") / F.sum("weight").over(
        Window.partitionBy("text_id")
    )
    mass = (ceil(normalized_weight * _FIXED_POINT_SCALE) * col("count")).alias("mass")
    return lookup_join(text_terms.filter("unclassified"), weights, ["word"]).select(
        "text_id", "word", mass
    )


def _assign_topics(term_weights: DataFrame, min_overlap: float) -> DataFrame:
    """Assign each text a topic (`theme`), identified by the minimum hash of its seed terms."""
    text_topics = _get_dominant_topic(
        term_weights.withColumn("theme", xxhash64("word")), "text_id"
    )
    while True:
        centroids = materialize(
            _compute_centroids(term_weights, text_topics), "centres"
        )
        term_topics = materialize(_get_dominant_topic(centroids, "word"), "owners")
        merge_edges = materialize(
            _find_merge_edges(centroids, term_topics, min_overlap), "merges"
        )
        if merge_edges.isEmpty():
            return _get_dominant_topic(
                lookup_join(term_weights, term_topics, ["word"], "left"), "text_id"
            )
        components = connected_components(merge_edges)
        merged_ids = components.groupBy("component").agg(F.min("node").alias("merged"))
        id_mapping = lookup_join(
            components, merged_ids, ["component"], "left"
        ).withColumnRenamed("node", "theme")
        term_topics = lookup_join(term_topics, id_mapping, ["theme"], "left")
        term_topics = term_topics.select(
            "word", coalesce("merged", "theme").alias("theme")
        )
        text_topics = _get_dominant_topic(
            lookup_join(term_weights, term_topics, ["word"], "left"), "text_id"
        )


def _compute_centroids(term_weights: DataFrame, text_topics: DataFrame) -> DataFrame:
    return (
        term_weights.join(text_topics, "text_id")
        .groupBy("theme", "word")
        .agg(_sum_mass())
    )


def _find_merge_edges(
    centroids: DataFrame, term_topics: DataFrame, min_overlap: float
) -> DataFrame:
    """Link each topic to the topic it overlaps most, if the overlap is at least `min_overlap`."""
    overlaps = lookup_join(
        centroids, term_topics.toDF("word", "other"), ["word"], "left"
    )
    cross_topic_mass = when(col("theme") != col("other"), struct("mass", "other"))
    return (
        overlaps.groupBy("theme", "other")
        .agg(_sum_mass())
        .groupBy("theme")
        .agg(_sum_mass(), F.max(cross_topic_mass).alias("most"))
        .filter(col("most.mass") >= min_overlap * col("mass"))
        .selectExpr("theme AS node", "most.other")
    )


def _get_dominant_topic(df: DataFrame, key: str) -> DataFrame:
    """Return the topic (`theme`) with the highest total mass for each key."""
    topic_masses = df.groupBy(key, "theme").agg(_sum_mass())
    return topic_masses.groupBy(key).agg(
        F.max(struct("mass", "theme"))["theme"].alias("theme")
    )


def _sum_mass() -> Column:
    return F.sum("mass").alias("mass")


def _rank_topics(assigned: DataFrame, n_topics: int | None) -> DataFrame:
    sizes = (
        assigned.dropna(subset="theme").groupBy("theme").agg(F.sum("count").alias("n"))
    )
    size_order = struct(-col("n"), "theme")
    ranked = with_running_totals_by_range(
        sizes.withColumn("one", lit(1)), [], size_order, ["one"]
    )
    ranked = ranked.select("theme", col("running_one").cast("int").alias("topic_id"))
    return ranked if n_topics is None else ranked.filter(col("topic_id") <= n_topics)


def _get_topic_terms(term_weights: DataFrame, text_topics: DataFrame) -> DataFrame:
    order = [desc("mass"), "word"]
    top_terms = top_per_key(
        _compute_centroids(term_weights, text_topics),
        ["theme"],
        order,
        _N_TOP_TERMS,
        "place",
    )
    is_significant = 5 * col("mass") >= F.max("mass").over(Window.partitionBy("theme"))
    top_terms = top_terms.withColumn("is_telling", is_significant).filter("is_telling")
    sorted_terms = sort_array(collect_list(struct("place", "word")))["word"]
    return top_terms.groupBy("theme").agg(
        array_join(sorted_terms, ", ").alias("topic_terms")
    )
