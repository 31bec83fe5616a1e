"""Queries on stop reasons and their classification rules."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.plans import reasons
from trialmill.queries.dataset import Dataset


def classify_stop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stopped trial's stop reason and its keyword-based category."""
    classified_df = reasons.classified_stops(Dataset(spark, folder).trials())
    return classified_df.select("nct_id", "why_stopped", reasons.CATEGORY_COLUMN)


def stop_reason_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of stop reasons by area, phase, sponsor class and year."""
    return reasons.reason_mix(Dataset(spark, folder).trials())


def unclassified_reason_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find recurring phrases in unclassified reasons, as candidates for new keywords."""
    return reasons.unclassified_phrases(Dataset(spark, folder).trials())


def stop_keyword_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each keyword's contribution and how often an earlier rule takes precedence."""
    return reasons.keyword_audit(Dataset(spark, folder).trials())


def negation_aware_stop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Find reasons that are misclassified because the matched keyword is negated."""
    return reasons.denied_keywords(Dataset(spark, folder).trials())


def reclassify_with_rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the analysts' proposed rules to the unclassified reasons."""
    dataset = Dataset(spark, folder)
    return reasons.reclassify(dataset.trials(), dataset.table("reason_rules"))


def keyword_rules_vs_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the keyword rules against manual labels, reporting precision and recall."""
    dataset = Dataset(spark, folder)
    return reasons.rules_against_labels(
        dataset.trials(), dataset.table("reason_labels")
    )


def reason_wording_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate stop reason texts."""
    return reasons.wording_groups(Dataset(spark, folder).trials())


def sample_reasons_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic stratified sample of the unlabeled reasons."""
    dataset = Dataset(spark, folder)
    return reasons.review_sample(dataset.trials(), dataset.table("reason_labels"))


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure inter-annotator agreement for each category."""
    return reasons.label_agreement(Dataset(spark, folder).table("reason_labels"))
