"""Test trained models on held-out trials against independently computed baselines."""

import math
import re
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, collect_set, concat, lit, when

from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    column,
    create_input_df,
    raw_row,
    create_trials_df,
)
from trialmill.domain import AREA, ONGOING_STATUSES
from trialmill.functions.trials import condition_names, enrollment_bucket
from trialmill.models import classifiers, forecasts, topics
from trialmill.models.naive_bayes import NaiveBayes
from trialmill.models.saving import load_report
from trialmill.plans import lookalikes, reasons
from trialmill.queries.dataset import Dataset

UNSEEN_ROWS = [
    raw_row("A", area="new", lead_sponsor="New", enrollment_count="1e9"),
    raw_row("B", "NA"),
]


@pytest.fixture(scope="module")
def data(spark, sample_folder):
    return Dataset(spark, sample_folder)


def get_train_test_splits(scores_df, trials_df, *columns):
    pdf = scores_df.join(trials_df.select("nct_id", *columns), "nct_id").toPandas()
    assert len(pdf) == pdf.nct_id.nunique() == trials_df.count()
    return pdf[pdf.data_split == "train"], pdf[pdf.data_split == "test"]


def roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_risk_model_is_calibrated_and_outperforms_enrollment_baseline(
    spark, data, tmp_path
):
    scores_df = forecasts.train_risk_model(data.trials(), str(tmp_path))
    bucket = coalesce(enrollment_bucket(), lit("none")).alias("bucket")
    train, test = get_train_test_splits(scores_df, data.trials(), bucket)
    bucket_rates = test.bucket.map(train.groupby("bucket").terminated_flag.mean())
    auc, baseline_auc = (
        roc_auc(score, test.terminated_flag)
        for score in (test.risk_score, bucket_rates)
    )
    assert train.risk_score.mean() == pytest.approx(
        train.terminated_flag.mean(), abs=0.005
    )
    assert auc > baseline_auc
    expected = {"n_test": len(test), "roc_auc": auc, "baseline_roc_auc": baseline_auc}
    assert load_report(spark, str(tmp_path)) == pytest.approx(expected, abs=1e-4)

    rescored_df = forecasts.score_risk(data.trials(), str(tmp_path))
    assert_same_rows(
        *[
            df.select("nct_id", "risk_score").collect()
            for df in (rescored_df, scores_df)
        ]
    )
    unseen_df = forecasts.score_risk(
        create_trials_df(spark, UNSEEN_ROWS), str(tmp_path)
    )
    assert [0 < score < 1 for score in column(unseen_df, "risk_score")] == [True, True]


def test_duration_model_outperforms_group_median_baseline(spark, data, tmp_path):
    scores_df = forecasts.train_duration_model(data.trials(), str(tmp_path))
    train, test = get_train_test_splits(
        scores_df, data.trials(), concat(AREA, "phase_clean").alias("group")
    )
    medians = test.group.map(train.groupby("group").duration_months.median())
    mae, baseline_mae = (
        (pred - test.duration_months).abs().mean()
        for pred in (test.predicted_months, medians)
    )
    assert mae < baseline_mae
    report = load_report(spark, str(tmp_path))
    assert list(report.values()) == pytest.approx([len(test), mae, baseline_mae])
    unseen_df = forecasts.forecast_duration(
        create_trials_df(spark, UNSEEN_ROWS), str(tmp_path)
    )
    assert [0 < months <= 240 for months in column(unseen_df, "predicted_months")] == [
        True,
        True,
    ]


def test_area_classifier_outperforms_condition_lookup_baseline(spark, data, tmp_path):
    scores_df = classifiers.train_area_classifier(data.trials(), str(tmp_path))
    train, test = get_train_test_splits(
        scores_df, data.trials().fillna({"conditions": ""}), "conditions"
    )
    modal_areas = train.groupby("conditions")[AREA].agg(lambda areas: areas.mode()[0])
    baseline = (
        test.conditions.map(modal_areas).fillna(train[AREA].mode()[0]) == test[AREA]
    ).mean()
    accuracy = (test.predicted_area == test[AREA]).mean()
    assert accuracy > baseline and test.confidence.between(0, 1).all()
    report = load_report(spark, str(tmp_path))
    assert list(report.values()) == pytest.approx([len(test), accuracy, baseline])

    titles = ["Novelcarditis", "NOVELCARDITIS", None]
    rows = [raw_row(str(n), brief_title=title) for n, title in enumerate(titles)]
    predictions_df = classifiers.classify_areas(
        create_trials_df(spark, rows), str(tmp_path)
    )
    lowercase_row, uppercase_row, null_title_row = sorted(predictions_df.collect())
    assert (
        lowercase_row[1:] == uppercase_row[1:]
        and null_title_row.predicted_area == "oncology"
    )


def test_reason_classifier_outperforms_keyword_rules_without_label_leakage(
    spark, data, tmp_path
):
    trials_df = data.trials()
    labels_df = data.table("reason_labels")
    model_dir = str(tmp_path / "first")
    scores_df = classifiers.train_reason_classifier(trials_df, labels_df, model_dir)
    _, test = get_train_test_splits(
        scores_df, reasons.classified_stops(trials_df), reasons.CATEGORY_COLUMN
    )
    error_rate, baseline_error_rate = (
        (test[prediction_col] != test.reviewer_category).mean()
        for prediction_col in ("predicted_category", reasons.CATEGORY_COLUMN)
    )
    assert error_rate <= baseline_error_rate * 2 / 3
    report = load_report(spark, model_dir)
    assert list(report.values()) == pytest.approx(
        [len(test), 1 - error_rate, 1 - baseline_error_rate]
    )

    is_test_label = (col("labeled_at").cast("date") >= "2026-05-15") & col(
        "category"
    ).isNotNull()
    corrupted_df = labels_df.withColumn(
        "category", when(is_test_label, "Spoiled").otherwise(col("category"))
    )
    classifiers.train_reason_classifier(
        trials_df, corrupted_df, str(tmp_path / "second")
    )
    rescored_df = classifiers.classify_reasons(trials_df, str(tmp_path / "second"))
    assert_same_rows(
        rescored_df.collect(), scores_df.select(*rescored_df.columns).collect()
    )


def test_reason_classifier_defaults_to_unspecified_without_labels(spark, tmp_path):
    trials_df = create_trials_df(
        spark, [raw_row(overall_status="WITHDRAWN", why_stopped="No funds")]
    )
    labels_df = create_input_df(spark, "reason_labels", [])
    scores_df = classifiers.train_reason_classifier(trials_df, labels_df, str(tmp_path))
    assert column(scores_df, "predicted_category") == ["Other/unspecified"]


def test_naive_bayes_supports_high_cardinality_labels(spark, tmp_path):
    rows = [(f"label {n}", ["shared", f"own {n}"]) for n in range(300)]
    train_df = spark.createDataFrame(rows, ["truth", "terms"])
    model = NaiveBayes.train(train_df, "truth", str(tmp_path), default="none")
    predictions = model.predict(train_df, "guess").collect()
    assert len(predictions) == 300 and all(
        row.guess == row.truth for row in predictions
    )
    assert [row.confidence for row in predictions] == pytest.approx(
        [1.2 / (1.2 + 299 * 0.2)] * 300, 1e-4
    )


def create_stopped_trials_df(spark, texts):
    rows = [
        raw_row(str(n), overall_status="WITHDRAWN", why_stopped=t)
        for n, t in enumerate(texts)
    ]
    return create_trials_df(spark, rows)


def test_synthetic_topics_are_recovered_intact_with_large_vocabulary(spark):
    roles = ("nurse", "surgeon", "chemist")
    events = ("retired", "moved abroad", "fell ill")
    products = ("tablets", "syringes")
    issues = ("expired", "never arrived", "got recalled")
    staff = [f"The {role} {event}" for role in roles for event in events]
    supply = [f"The {product} {issue}" for product in products for issue in issues]
    frequent_noise = [" ".join(f"w{n}x{m}" for m in range(7_000)) for n in range(3)] * 3
    result_df = topics.reason_topics(
        create_stopped_trials_df(spark, [*staff, *supply, "Flood"] * 2 + frequent_noise)
    )
    topic_groups = result_df.where("length(why_stopped) < 99").groupBy(
        "topic_id", "topic_trials"
    )
    topic_groups = topic_groups.agg(collect_set("why_stopped")).collect()
    reasons_by_topic = {row[:2]: sorted(row[2]) for row in topic_groups}
    assert reasons_by_topic == {
        (1, 18): sorted(staff),
        (2, 12): sorted(supply),
        (6, 2): ["Flood"],
    }


def test_topics_cover_unclassified_stops_and_agree_with_held_out_labels(data, settings):
    result_df = topics.reason_topics(data.trials())
    unclassified_df = reasons.unclassified_stops(data.trials())
    assert sorted(column(result_df, "nct_id")) == sorted(
        column(unclassified_df, "nct_id")
    )
    labeled_df = result_df.join(
        reasons.get_latest_reviewer_labels(data.table("reason_labels")), "nct_id"
    )
    counts = labeled_df.toPandas().groupby(["topic_id", "reviewer_category"]).size()
    assert counts.groupby("topic_id").max().sum() / counts.sum() > 0.7
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for n_partitions in (2, 4):
        settings({"spark.sql.shuffle.partitions": str(n_partitions)})
        rerun_df = topics.reason_topics(data.trials().repartition(5))
        assert_same_rows(rerun_df.collect(), result_df.collect())


@pytest.mark.parametrize("n_themes", [0, 1, 2, 5])
def test_topics_handle_few_distinct_reasons(spark, n_themes):
    texts = [f"theme{letter}" for letter in "abcde"[:n_themes]] * 3 + ["unique", "?"]
    result_df = topics.reason_topics(create_stopped_trials_df(spark, texts), n_topics=4)
    assert set(column(result_df, "topic_id")) == set(range(min(n_themes, 4) + 1))


def test_ranking_prioritizes_title_over_enrollment_and_uses_all_terms(spark):
    def make_trial(nct_id, title, enrollment="199", **overrides):
        return raw_row(
            nct_id,
            brief_title=title,
            conditions="Gout",
            enrollment_count=enrollment,
            **overrides,
        )

    rows = [
        make_trial(
            "ongoing", "alpha beta gamma common", "50", overall_status="RECRUITING"
        )
    ]
    rows += [make_trial("twin", "alpha beta gamma common", "49")]
    rows += [
        make_trial("3 terms", "alpha beta gamma x"),
        make_trial("4 terms", "alpha beta gamma common y"),
    ]
    rows += [make_trial(f"unrelated {n}", f"common other{n}") for n in range(20)]
    matches_df = lookalikes.comparable_closed_trials(
        create_trials_df(spark, rows), 3
    ).orderBy("match_rank")
    assert column(matches_df, "comparable_nct_id") == ["twin", "4 terms", "3 terms"]
    assert column(matches_df, "shared_title_terms") == [4, 4, 3]


def test_most_similar_trial_ranks_first_despite_many_newer_candidates(spark):
    def make_trial(
        nct_id, title, end_date="2024-01-01", conditions="Gout", **overrides
    ):
        return raw_row(
            nct_id,
            brief_title=title,
            conditions=conditions,
            completion_date=end_date,
            **overrides,
        )

    rare_terms = " ".join(f"rare{n}" for n in range(12))
    rows = [make_trial("ongoing", f"{rare_terms} study", overall_status="RECRUITING")]
    rows += [make_trial("other", "pilot", overall_status="RECRUITING")]
    rows += [make_trial("closest", f"{rare_terms} study pilot", "2022-01-01")]
    rows += [make_trial(f"crowd {n}", f"{rare_terms} own{n}") for n in range(20)]
    rows += [
        make_trial(f"filler {n}", "pilot study", conditions="Flu") for n in range(300)
    ]
    matches_df = lookalikes.comparable_closed_trials(create_trials_df(spark, rows))
    top_match_df = matches_df.where("nct_id = 'ongoing' AND match_rank = 1")
    assert column(top_match_df, "comparable_nct_id") == ["closest"]


def assert_matches_brute_force(trials_df, result_df, every=1):
    rows = trials_df.withColumns(
        {"names": condition_names(), "size": enrollment_bucket()}
    ).collect()
    ongoing = [row for row in rows if row.overall_status in ONGOING_STATUSES]
    closed = [
        row for row in rows if row.terminated_flag or row.overall_status == "COMPLETED"
    ]
    titles = {row.nct_id: (row.brief_title or "").lower() for row in ongoing + closed}
    terms = {
        key: set(re.findall(r"[^\W_²](?:[^\W_²]|-)*", title))
        for key, title in titles.items()
    }
    doc_freq = Counter(term for title_terms in terms.values() for term in title_terms)
    idf = {
        term: math.ceil(1_000 * math.log1p(len(terms) / n))
        for term, n in doc_freq.items()
    }

    def compute_similarity(a, b):
        set_a, set_b = terms[a.nct_id], terms[b.nct_id]
        title_score = sum(map(idf.get, set_a & set_b)) / (
            sum(map(idf.get, set_a | set_b)) or 1
        )
        set_a = set(a.names or ())
        set_b = set(b.names or ())
        condition_score = 2 + (set_a == set_b) if set_a & set_b else a[AREA] == b[AREA]
        design_score = (a.phase_clean == b.phase_clean) * (1 + (a.size == b.size))
        return (
            0.45 * title_score + 0.4 * (condition_score / 3) + 0.15 * (design_score / 2)
        )

    result_df = result_df.toPandas().sort_values("match_rank")
    assert Counter(result_df.nct_id) == dict.fromkeys(
        (row.nct_id for row in ongoing), 5
    )
    closed.sort(
        key=lambda row: (
            date.max - (row.completion_date_parsed or date.min),
            row.nct_id,
        )
    )
    for a in ongoing[::every]:
        scores = {b.nct_id: compute_similarity(a, b) for b in closed}
        matches = result_df[result_df.nct_id == a.nct_id]
        assert (
            matches.similarity - matches.comparable_nct_id.map(scores)
        ).abs().max() < 1e-9
        assert (
            list(matches.comparable_nct_id)
            == sorted(scores, key=scores.get, reverse=True)[:5]
        )


def test_comparable_trials_match_brute_force_scores_and_ranking(data):
    trials_df = data.trials()
    assert_matches_brute_force(
        trials_df, lookalikes.comparable_closed_trials(trials_df), every=20
    )


def test_comparable_trials_handle_ties_empty_titles_and_unmatched_areas(spark):
    rng = Random(3)

    def make_trial(nct_id, status, areas):
        return raw_row(
            nct_id,
            area=rng.choice(areas),
            overall_status=status,
            brief_title=" ".join(rng.sample("abcdefgh", rng.randint(0, 5))) or None,
            conditions="; ".join(rng.sample("ABCDEFGHIJKLMNOPQRST", rng.randint(0, 2)))
            or None,
            phase=rng.choice(["PHASE1", "PHASE2", "NA"]),
            enrollment_count=rng.choice(["10", "300", None]),
            completion_date=rng.choice(["2022-01-01", "2023-01-01", None]),
        )

    rows = [
        make_trial(f"closed {n}", "COMPLETED", ["oncology", "neurology"])
        for n in range(200)
    ]
    rows += [
        make_trial(f"ongoing {n}", "RECRUITING", ["oncology", "new"])
        for n in range(100)
    ]
    trials_df = create_trials_df(spark, rows)
    assert_matches_brute_force(
        trials_df, lookalikes.comparable_closed_trials(trials_df)
    )


def test_comparable_trials_have_bounded_shuffle_and_are_independent_of_tile_size(
    spark, data, monkeypatch
):
    trials_df, matches = data.trials(), []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: matches.extend(
            lookalikes.comparable_closed_trials(trials_df).collect()
        ),
    )
    assert shuffle_bytes < 1_500 * trials_df.count()
    monkeypatch.setattr(lookalikes, "FREQUENT_TERMS", 20)
    assert_same_rows(
        lookalikes.comparable_closed_trials(trials_df, tile_rows=40).collect(), matches
    )
