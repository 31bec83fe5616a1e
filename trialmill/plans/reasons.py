"""Keyword classification of free-text stop reasons, and reports for improving the rules."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    regexp_replace,
    sha2,
    try_divide,
    when,
)

from trialmill.domain import AREA, OTHER_REASON, STOP_REASON_RULES
from trialmill.functions.labels import recode, year_label
from trialmill.functions.text import (
    WORD_CHARACTER,
    contains_any,
    phrases,
    wording,
    words,
)
from trialmill.functions.trials import is_phased, is_stopped, stop_reason_category
from trialmill.operators.components import assign_node_ids, assign_group_names
from trialmill.operators.edits import find_word_deletion_edges
from trialmill.operators.joins import keyword_join, lookup_join
from trialmill.operators.rows import (
    filter_without_pushdown,
    last_per_key,
    top_per_key,
    with_all_labels,
)

CATEGORY_COLUMN = "stop_reason_category"

# A negation's scope runs from one of these words to the end of its clause.
NEGATION_PATTERN = (
    rf"(?i)(?:\A|[^{WORD_CHARACTER}])(?:no|not|without)(?!{WORD_CHARACTER})[^.,;\n]*"
)


def classified_stops(trials: DataFrame) -> DataFrame:
    """Return stopped trials that have a stop reason, with its `stop_reason_category`.

    Precedence follows rule order, not position in the text. Negation isn't handled: "Business
    reasons, no safety concern" is classified as a safety concern.
    """
    stopped_with_reason = trials.filter(is_stopped() & col("why_stopped").isNotNull())
    return stopped_with_reason.withColumn(CATEGORY_COLUMN, stop_reason_category())


def unclassified_stops(trials: DataFrame) -> DataFrame:
    """Return stopped trials whose reason matches no keyword."""
    return filter_without_pushdown(
        classified_stops(trials), col(CATEGORY_COLUMN) == OTHER_REASON
    )


def get_latest_reviewer_labels(labels: DataFrame) -> DataFrame:
    """Return each trial's latest non-skipped label as `reviewer_category` and `labeled_at`."""
    valid_labels = labels.filter(col("category").isNotNull()).selectExpr(
        "nct_id", "category AS reviewer_category", "labeled_at", "label_id"
    )
    return last_per_key(valid_labels, ["nct_id"], ["labeled_at", "label_id"]).drop(
        "label_id"
    )


def reason_mix(trials: DataFrame) -> DataFrame:
    """Compute category shares and lift over baseline by area, phase, sponsor class and year."""
    factors = {
        "area": col(AREA),
        "phase": when(is_phased(), col("phase_clean")),
        "sponsor_class": col("lead_sponsor_class"),
        "completion_year": year_label(col("completion_date_parsed")),
    }
    counts = (
        classified_stops(trials)
        .groupBy(
            CATEGORY_COLUMN, *[value.alias(name) for name, value in factors.items()]
        )
        .count()
        .unpivot([CATEGORY_COLUMN, "count"], list(factors), "factor", "factor_value")
        .filter(col("factor_value").isNotNull())
        .groupBy("factor", "factor_value", CATEGORY_COLUMN)
        .agg(F.sum("count").alias("n_trials"))
    )

    def sum_by(*keys: str) -> Column:
        return F.sum("n_trials").over(Window.partitionBy("factor", *keys))

    share = col("n_trials") / sum_by("factor_value")
    baseline = sum_by(CATEGORY_COLUMN) / sum_by()
    return counts.withColumns({"share": share, "lift": share / baseline})


def unclassified_phrases(
    trials: DataFrame, max_words: int = 3, min_trials: int = 3
) -> DataFrame:
    """Find frequent n-grams in unclassified reasons and measure how specific they are to them."""
    is_unclassified = col(CATEGORY_COLUMN) == OTHER_REASON
    counters = {"n_unclassified": is_unclassified, "n_classified": ~is_unclassified}
    ngrams = concat(*[phrases(col("words"), n + 1) for n in range(max_words)])
    return (
        classified_stops(trials)
        .groupBy("why_stopped")
        .agg(*[count_if(predicate).alias(name) for name, predicate in counters.items()])
        .withColumn("words", words(col("why_stopped")))
        .select(explode(array_distinct(ngrams)).alias("phrase"), *counters)
        .groupBy("phrase")
        .agg(*[F.sum(name).alias(name) for name in counters])
        .filter(col("n_unclassified") >= min_trials)
        .selectExpr(
            "phrase",
            "array_size(split(phrase, ' ')) AS n_words",
            *counters,
            "n_unclassified / (n_unclassified + n_classified) AS unclassified_share",
        )
    )


def keyword_audit(trials: DataFrame) -> DataFrame:
    """Count each keyword's matches, those its rule wins, and those with no other keyword."""
    categories = {
        word: rule for rule, keywords in STOP_REASON_RULES.items() for word in keywords
    }
    flag_cols = {word: f"has_{i}" for i, word in enumerate(categories)}
    matches = [
        contains_any(col("why_stopped"), [word]).alias(flag_cols[word])
        for word in categories
    ]
    match_patterns = (
        classified_stops(trials)
        .groupBy(CATEGORY_COLUMN, *matches)
        .count()
        .withColumn(
            "n_keywords",
            reduce(add, [col(name).cast("int") for name in flag_cols.values()]),
        )
        .unpivot(
            [CATEGORY_COLUMN, "count", "n_keywords"],
            [col(name).alias(word) for word, name in flag_cols.items()],
            "keyword",
            "matched",
        )
    )
    rule_category = recode(col("keyword"), categories, OTHER_REASON)

    def count_trials_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    counts = (
        match_patterns.filter("matched")
        .groupBy("keyword")
        .agg(
            F.sum("count").alias("n_matched"),
            count_trials_where(col(CATEGORY_COLUMN) == rule_category).alias("n_won"),
            count_trials_where(col(CATEGORY_COLUMN) != rule_category).alias(
                "n_overruled"
            ),
            count_trials_where(col("n_keywords") == 1).alias("n_sole"),
        )
    )
    all_counts = with_all_labels(counts, "keyword", list(categories)).fillna(0)
    return all_counts.select(
        "keyword", rule_category.alias("rule_category"), *counts.columns[1:]
    )


def denied_keywords(trials: DataFrame) -> DataFrame:
    """Return reasons whose category changes when negations like "no safety concern" are removed."""
    return filter_without_pushdown(
        classified_stops(trials)
        .filter(col("why_stopped").rlike(NEGATION_PATTERN))
        .withColumn("affirmed", regexp_replace("why_stopped", NEGATION_PATTERN, "."))
        .select(
            "nct_id",
            "why_stopped",
            col(CATEGORY_COLUMN).alias("keyword_category"),
            stop_reason_category("affirmed").alias("revised_category"),
        ),
        col("keyword_category") != col("revised_category"),
    )


def reclassify(trials: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply proposed keyword rules to unclassified reasons; the lowest `rule_id` has priority."""
    reasons = unclassified_stops(trials).select("nct_id", "why_stopped")
    return (
        keyword_join(reasons, "why_stopped", rules, "keyword")
        .groupBy("nct_id")
        .agg(
            F.min("rule_id").alias("rule_id"),
            coalesce(min_by("category", "rule_id"), lit(OTHER_REASON)).alias(
                "new_category"
            ),
            count("rule_id").cast("int").alias("n_rules_matched"),
        )
    )


def rules_against_labels(trials: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the keyword rules' confusion matrix; its diagonal shares are precision and recall."""

    def compute_share(category_col: str):
        total = F.sum("n_trials").over(Window.partitionBy(category_col))
        return (col("n_trials") / total).alias(f"share_of_{category_col}")

    return (
        classified_stops(trials)
        .join(get_latest_reviewer_labels(labels), "nct_id")
        .groupBy(col(CATEGORY_COLUMN).alias("keyword_category"), "reviewer_category")
        .agg(count("*").alias("n_trials"))
        .select(
            "*", compute_share("keyword_category"), compute_share("reviewer_category")
        )
    )


def label_agreement(labels: DataFrame) -> DataFrame:
    """Compute inter-rater agreement: how often another reviewer of a trial chose the same category.

    This is an upper bound for any classifier. Only each reviewer's latest label per trial counts.
    Per-category agreement is derived from vote counts per trial, avoiding a self-join.
    """
    valid_labels = labels.filter(col("category").isNotNull())
    latest_labels = last_per_key(
        valid_labels, ["nct_id", "reviewer"], ["labeled_at", "label_id"]
    )
    votes = col("count")
    return (
        latest_labels.groupBy("nct_id", "category")
        .count()
        .withColumn("all_votes", F.sum(votes).over(Window.partitionBy("nct_id")))
        .groupBy("category")
        .agg(
            F.sum(votes).alias("n_labels"),
            F.sum(votes * (col("all_votes") - 1)).alias("n_second_opinions"),
            F.sum(votes * (votes - 1)).alias("n_agreeing"),
        )
        .withColumn("agreement", try_divide("n_agreeing", "n_second_opinions"))
    )


def review_sample(
    trials: DataFrame, labels: DataFrame, per_stratum: int = 20
) -> DataFrame:
    """Sample unlabelled reasons, stratified by area and category, with sampling weights.

    Trials are selected in hashed ID order, so the sample is deterministic and new data doesn't
    reorder existing candidates.
    """
    strata_cols = [AREA, CATEGORY_COLUMN]
    labelled_ids = (
        labels.filter(col("category").isNotNull()).select("nct_id").distinct()
    )
    candidates = classified_stops(trials).select("nct_id", *strata_cols, "why_stopped")
    candidates = candidates.join(labelled_ids, "nct_id", "left_anti")
    weight = count("*") / least(count("*"), lit(per_stratum))
    sample = top_per_key(
        candidates, strata_cols, [sha2("nct_id", 256)], per_stratum, "draw_no"
    )
    return lookup_join(
        sample,
        candidates.groupBy(*strata_cols).agg(weight.alias("weight")),
        strata_cols,
    )


def wording_groups(trials: DataFrame) -> DataFrame:
    """Cluster reasons into connected components linked by single-word insertions or deletions."""
    normalized = classified_stops(trials).select(
        wording(col("why_stopped")).alias("wording")
    )
    counts = normalized.groupBy("wording").agg(count("*").alias("n_trials"))
    nodes = assign_node_ids(filter_without_pushdown(counts, col("wording") != ""))
    edges = find_word_deletion_edges(nodes, "wording", min_words=2)
    return assign_group_names(nodes, edges, "wording", "n_trials").withColumnsRenamed(
        {"group_name": "group_wording", "group_weight": "group_trials"}
    )
