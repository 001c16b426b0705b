from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit, pmod

from feedlens.frames import create_small_dataframe
from feedlens.functions.text import words
from feedlens.operators.classification import hinge, selection, solver, splits, svm
from feedlens.operators.classification.descent import (
    DescentConfig,
    train_gradient_descent,
)
from feedlens.operators.classification.lexicon import Lexicon, audit_terms
from feedlens.operators.classification.svm import TextModel, fit_svm, update_model
from feedlens.plans import classifiers, sentiment_steps
from feedlens.plans.inputs import read_points, read_reviews
from feedlens.session import scoped_settings
from feedlens.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    drop_cached_blocks,
    get_physical_plan,
    collect_rows,
    get_sample_dir,
)

# Synthetic reviews, including an empty sentence, a whitespace-only one and conflicting labels.
SAMPLE_REVIEWS = [
    ("good good film", 1),
    ("bad film", 0),
    ("bad film", 1),
    ("a  bad plot", 0),
    ("", 1),
    ("  ", 0),
    ("good plot ", 1),
]


def make_reviews_df(spark, examples):
    rows = [(line_id, *example) for line_id, example in enumerate(examples)]
    return create_small_dataframe(
        spark, rows, "line_id bigint, sentence string, label int"
    )


def compute_loss(model, reviews_df):
    return model.score(reviews_df, "sentence").select(model.loss()).first()[0]


def compute_optimal_loss(examples):
    return brute_force.svm_loss(brute_force.fit_optimal_svm(examples), examples)


def test_reported_loss_matches_word_weights_and_is_near_optimal(spark, data_dir):
    examples = collect_rows(read_reviews(spark, data_dir).select("sentence", "label"))
    rows = classifiers.svm_fit_weights(spark, data_dir).collect()
    word_counts = Counter(
        word for text, _ in examples for word in brute_force.words(text)
    )
    assert {row.word: row.n_occurrences for row in rows} == word_counts
    hinge_loss = brute_force.svm_loss(
        {row.word: row.weight for row in rows}, examples, strength=0
    )
    l2_penalty = 0.005 * sum(
        w * w for w in {row.bucket: row.weight for row in rows}.values()
    )
    assert rows[0].loss == pytest.approx(hinge_loss + l2_penalty)
    assert rows[0].loss <= compute_optimal_loss(examples) + 0.01


@pytest.mark.parametrize(
    "examples",
    [
        SAMPLE_REVIEWS,
        [("alone", 1)],
        [("same words", 0)] * 5,
        [("a", 1), ("a", 0)],
        [(" ", 1)],
    ],
    ids=["few", "one review", "one label", "no signal", "no words"],
)
def test_fit_handles_degenerate_training_sets(spark, examples):
    reviews_df = make_reviews_df(spark, examples)
    optimal_loss = compute_optimal_loss(examples) if examples[0][0].strip() else 1.0
    assert (
        compute_loss(fit_svm(reviews_df, "sentence"), reviews_df) <= optimal_loss + 0.01
    )


def test_reloaded_model_preserves_scores_and_unknown_words_score_zero(
    spark, tmp_path, monkeypatch
):
    model = fit_svm(make_reviews_df(spark, SAMPLE_REVIEWS), "sentence")
    model.save(spark, str(tmp_path))
    test_df = make_reviews_df(
        spark, [("good film", 1), ("film good ", 1), ("unheard", 0), (None, 0)]
    )
    scores = collect_rows(
        TextModel.load(spark, str(tmp_path)).score(test_df, "sentence")
    )
    assert scores == collect_rows(model.score(test_df, "sentence"))
    assert [row[3:] for row in scores] == [(scores[0][3], 1)] * 2 + [
        (0.0, 0),
        (None, None),
    ]
    monkeypatch.setattr(svm, "FEATURE_RECIPE", "another recipe")
    with pytest.raises(ValueError, match="no model for these features"):
        TextModel.load(spark, str(tmp_path))


def test_fit_loss_is_no_worse_than_linear_svc(spark):
    reviews_df = read_reviews(spark, get_sample_dir("sf0.001"))
    tokens_df = reviews_df.withColumn("words", words("sentence"))
    features_df = (
        CountVectorizer(inputCol="words", outputCol="features")
        .fit(tokens_df)
        .transform(tokens_df)
    )
    baseline = LinearSVC(regParam=0.01, fitIntercept=False, standardization=False).fit(
        features_df
    )
    baseline_loss = baseline.summary().objectiveHistory[-1]
    assert (
        compute_loss(fit_svm(reviews_df, "sentence"), reviews_df)
        <= baseline_loss + solver.TOLERANCE
    )


def test_scoring_is_correct_across_arrow_batches_without_inlining_weights_in_plan(
    spark,
):
    model = TextModel(np.full(100_000, 0.125))
    texts = [None, "a b", "  ", "", None, None, " a  b ", "long " * 5_000, "  "]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        scored_df = model.score(
            create_small_dataframe(spark, zip(texts), "text string").coalesce(1), "text"
        )
        expected = [
            (t, None if t is None else len(brute_force.words(t)) / 8) for t in texts
        ]
        assert_same_rows(scored_df.drop("prediction"), expected)
    assert len(get_physical_plan(scored_df)) < 5_000


def test_fit_is_independent_of_partitioning_and_aggregation_strategy(
    spark, monkeypatch
):
    reviews_df = read_reviews(spark, get_sample_dir("sf0.01"))
    single_task_model = fit_svm(reviews_df, "sentence")
    monkeypatch.setattr(hinge, "_MAX_FETCHED_SUMS", 0)
    monkeypatch.setattr(hinge, "_MIN_WORDS_PER_TASK", 1)
    distributed_model = fit_svm(reviews_df.repartition(20, "line_id"), "sentence")
    assert np.array_equal(single_task_model.weights, distributed_model.weights)


def test_fit_survives_cache_eviction_before_every_pass(spark, monkeypatch):
    reviews_df = read_reviews(spark, get_sample_dir("sf0.01"))
    baseline = fit_svm(reviews_df, "sentence")
    original_measure = hinge.PackedExamples.measure

    def measure_after_eviction(examples, requests):
        assert drop_cached_blocks(spark)
        return original_measure(examples, requests)

    monkeypatch.setattr(hinge.PackedExamples, "measure", measure_after_eviction)
    assert np.array_equal(fit_svm(reviews_df, "sentence").weights, baseline.weights)


@pytest.mark.parametrize(("n_rows", "n_words"), [(100_000, 20), (1_000, 2_000)])
def test_tasks_process_examples_in_bounded_arrow_batches(
    spark, monkeypatch, n_rows, n_words
):
    examples_df = spark.range(n_rows, numPartitions=1).select(
        lit(1).alias("label"),
        array_repeat(pmod(F.hash("id"), 8), n_words).alias("indices"),
    )
    n_batches, n_oversized = (spark.sparkContext.accumulator(0) for _ in range(2))
    map_in_arrow = type(examples_df).mapInArrow
    original_conf = spark.conf.getAll

    def track_batch(batch):
        n_batches.add(1)
        n_oversized.add(int(batch.nbytes > 3 * 2**20))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(track_batch, batches)), schema)

    monkeypatch.setattr(type(examples_df), "mapInArrow", spy_map_in_arrow)
    with hinge.packed_examples(examples_df, 8) as examples:
        [sums] = examples.measure([hinge.LossRequest(np.zeros(8))])
    assert (sums.n_examples, sums.pull.sum()) == (n_rows, n_rows * n_words)
    assert n_batches.value > 0 and n_oversized.value == 0
    assert spark.conf.getAll == original_conf


def test_cross_validation_matches_reference_models(spark):
    data_dir = get_sample_dir("sf0.01")
    reviews_by_id = {
        row[0]: row[1:] for row in collect_rows(read_reviews(spark, data_dir))
    }
    rows_by_reg_param = defaultdict(list)
    for row in classifiers.svm_cross_validation(spark, data_dir).collect():
        rows_by_reg_param[float(row.strength)].append(row)
    assert sorted(rows_by_reg_param) == [0.001, 0.01, 0.1]
    best_reg_param = max(
        rows_by_reg_param,
        key=lambda reg_param: (rows_by_reg_param[reg_param][0].auc, reg_param),
    )
    for reg_param, rows in rows_by_reg_param.items():
        assert sorted(row.line_id for row in rows) == sorted(reviews_by_id)
        assert {row.is_best for row in rows} == {reg_param == best_reg_param}
        labels = [row.label for row in rows]
        assert rows[0].auc == pytest.approx(
            brute_force.auc(labels, [row.margin for row in rows])
        )
        fold_weights = [
            brute_force.fit_optimal_svm(
                [reviews_by_id[r.line_id] for r in rows if r.fold != fold], reg_param
            )
            for fold in range(3)
        ]
        margins = [
            brute_force.margin(fold_weights[row.fold], reviews_by_id[row.line_id][0])
            for row in rows
        ]
        assert rows[0].auc == pytest.approx(brute_force.auc(labels, margins), abs=0.02)


def test_learning_curve_matches_reference_models_on_nested_training_sets(spark):
    reviews_df = read_reviews(spark, get_sample_dir("sf0.01"))
    fold = splits.fold_number(4, splits.SPLIT_SEED + 1)
    train_rows = collect_rows(
        reviews_df.where(~splits.is_test()).select("sentence", "label", fold)
    )
    test_rows = reviews_df.where(splits.is_test()).collect()
    curve = selection.learning_curve(reviews_df, "sentence", n_doublings=2).collect()
    assert [point.train_share for point in curve] == [0.25, 0.5, 1.0]
    for point in curve:
        examples = [row[:2] for row in train_rows if row[2] < 4 * point.train_share]
        assert point.n_train == len(examples)
        assert point.n_train == pytest.approx(
            point.train_share * len(train_rows), rel=0.1
        )
        optimal_weights = brute_force.fit_optimal_svm(examples)
        margins = [
            brute_force.margin(optimal_weights, row.sentence) for row in test_rows
        ]
        expected_auc = brute_force.auc([row.label for row in test_rows], margins)
        assert point.auc == pytest.approx(expected_auc, abs=0.01)


def test_audit_terms_compares_lexicon_with_fitted_weights(spark):
    reviews_df = make_reviews_df(
        spark, [("good film", 1), ("bad film", 0), ("fab", 1), ("dull", 0)]
    )
    terms = {"good": 1, "bad": 1, "film": 1, "never": -1, "dull": 0}
    rows = [(term, Decimal(weight)) for term, weight in terms.items()]
    lexicon_df = create_small_dataframe(spark, rows, SCHEMAS["term_weights"])
    weights_df = svm.word_weights(
        reviews_df, "sentence", fit_svm(reviews_df, "sentence")
    )
    assert_same_rows(
        audit_terms(Lexicon(lexicon_df), weights_df).select(
            "word", "n_occurrences", "verdict"
        ),
        [
            ("good", 1, "confirmed"),
            ("bad", 1, "contradicted"),
            ("dull", 1, "contradicted"),
            ("film", 2, "unclear"),
            ("never", 0, "unused"),
            ("fab", 1, "missing"),
        ],
    )


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "n_partitions", "limit"),
    [(2**20, 1, 100_000), (2**20, 40, 4), (0, 3, 4)],
    ids=["to the end", "many tasks", "joined weights"],
)
def test_gradient_descent_matches_reference_implementation(
    spark, monkeypatch, max_broadcast_bytes, n_partitions, limit
):
    monkeypatch.setattr(hinge, "_MIN_WORDS_PER_TASK", 1)
    examples = (
        SAMPLE_REVIEWS * 9 + [("rare", 0)]
        if limit == 4
        else [("a b", 1), ("c c", 0), (" ", 1)]
    )
    weights, n_iterations = brute_force.run_gradient_descent(examples, limit)
    reviews_df = make_reviews_df(spark, examples).repartition(n_partitions, "line_id")
    result_df = train_gradient_descent(
        reviews_df, DescentConfig(max_iterations=limit), max_broadcast_bytes
    )
    assert_same_rows(
        result_df, [(word, weight, n_iterations) for word, weight in weights.items()]
    )


def make_noisy_reviews(n_reviews):
    """Generate synthetic reviews in which even-numbered words correlate with label 1."""
    rng = np.random.default_rng(0)
    documents = [rng.zipf(1.3, rng.integers(1, 9)) % 200 for _ in range(n_reviews)]
    return [
        (
            " ".join(f"w{n}" for n in word_ids),
            int(np.mean(word_ids % 2) < rng.normal(0.5, 0.2)),
        )
        for word_ids in documents
    ]


def test_gradient_descent_is_exact_without_full_scan_per_iteration(spark, monkeypatch):
    examples = SAMPLE_REVIEWS + make_noisy_reviews(500)
    scan_sizes = []
    original_measure = hinge.PackedExamples.measure

    def spy_measure(packed, requests):
        scan_sizes.append(packed.n_examples)
        return original_measure(packed, requests)

    monkeypatch.setattr(hinge, "_MIN_WORDS_PER_TASK", 1)
    monkeypatch.setattr(hinge.PackedExamples, "measure", spy_measure)
    weights, n_iterations = brute_force.run_gradient_descent(examples, 80)
    result_df = train_gradient_descent(
        make_reviews_df(spark, examples).coalesce(2), DescentConfig(max_iterations=80)
    )
    assert_same_rows(
        result_df, [(word, weight, n_iterations) for word, weight in weights.items()]
    )
    assert sum(scan_sizes) < n_iterations * len(examples) / 2


@pytest.mark.parametrize("reach", [0.0, 0.25, 50.0])
@pytest.mark.parametrize(
    "grain", [0.0, 0.25], ids=["far from the margin", "right on it"]
)
def test_subgradients_are_exact_inside_and_outside_weight_bounds(
    spark, monkeypatch, grain, reach
):
    monkeypatch.setattr(hinge, "_MIN_WORDS_PER_TASK", 1)
    rng = np.random.default_rng(1)
    rows = [(n % 2, rng.integers(90, size=n % 7).tolist()) for n in range(100)]
    signed_features = np.array(
        [(2 * y - 1) * np.bincount(np.int64(x), minlength=99) for y, x in rows]
    )
    center = grain * rng.integers(-4, 5, size=99)
    corner, outside = (
        center + offset * rng.choice([-1, 1], size=99) for offset in (reach, reach + 1)
    )
    df = create_small_dataframe(spark, rows, "label int, indices array<int>").coalesce(
        2
    )
    with (
        hinge.packed_examples(df, 99) as packed,
        packed.pulls_within(
            hinge.WeightBounds(center - reach, center + reach)
        ) as neg_subgradient,
    ):
        for weights in (center, corner, outside):
            assert np.array_equal(
                neg_subgradient(weights),
                signed_features[signed_features @ weights < 1].sum(axis=0),
            )
            assert drop_cached_blocks(spark)


def test_join_and_broadcast_descent_use_same_stopping_criterion(spark):
    reviews_df = make_reviews_df(spark, [("a b", 1), ("c c", 0)])
    config = DescentConfig(tolerance=0.0045)
    broadcast_rows = collect_rows(train_gradient_descent(reviews_df, config))
    assert 1 < broadcast_rows[0][2] < 10
    assert_same_rows(train_gradient_descent(reviews_df, config, 0), broadcast_rows)


def test_margin_scorer_selects_model_per_row(spark):
    scorer = svm.make_margin_scorer(
        [TextModel(np.full(8, weight)) for weight in (1.0, -2.0)]
    )
    df = create_small_dataframe(
        spark, [("a b", 0), (None, 1), ("a b c", 1)], "text string, fold int"
    )
    scored_df = df.select(scorer("text", df.fold))
    assert collect_rows(scored_df) == [(2.0,), (None,), (-6.0,)]


def test_incremental_training_approximates_full_batch_training(spark):
    reviews_df = read_reviews(spark, get_sample_dir("sf0.01"))
    model, losses = TextModel.untrained(), []
    for batch_id in range(3):
        model = update_model(
            model, reviews_df.where(reviews_df.line_id % 3 == batch_id), "sentence"
        )
        losses.append(compute_loss(model, reviews_df))
    assert model.n_examples == reviews_df.count()
    assert losses == sorted(losses, reverse=True)
    assert (
        losses[-1]
        <= compute_optimal_loss(collect_rows(reviews_df.select("sentence", "label")))
        + 0.04
    )
    assert np.array_equal(
        update_model(model, reviews_df.limit(0), "sentence").weights, model.weights
    )


def test_sentiment_steps_match_end_to_end_job(spark):
    data_dir = get_sample_dir("sf0.01")
    job_df = (
        classifiers.review_sentiment_job(spark, data_dir)
        .where("is_test")
        .orderBy("line_id")
    )
    expected = collect_rows(
        job_df.select("line_id", "sentence", "label", "margin", "prediction")
    )
    assert_same_rows(sentiment_steps.svm_predict(spark, data_dir), expected)
    preview_df = sentiment_steps.first_predictions(spark, data_dir)
    assert_same_rows(preview_df.drop("list_position"), expected[:100])
    summary = sentiment_steps.roc_auc(spark, data_dir).first()
    assert summary.auc_hard == pytest.approx(job_df.first().auc_holdout)

    weights = dict(collect_rows(sentiment_steps.svm_fit(spark, data_dir)))
    examples = {
        row[0]: row
        for row in sentiment_steps.labeled_examples(spark, data_dir).collect()
    }
    for line_id, _, _, margin, _ in expected:
        bucket_counts = zip(
            examples[line_id].buckets, examples[line_id].counts, strict=True
        )
        assert margin == pytest.approx(
            sum(weights.get(b, 0) * count for b, count in bucket_counts)
        )


def test_hashtag_ranking_excludes_predicted_spam(spark, data_dir):
    labeled_df = (
        read_points(spark, data_dir).dropna(subset="spam").select("message", "spam")
    )
    optimal_weights = brute_force.fit_optimal_svm(collect_rows(labeled_df))
    total_counts, clean_counts = Counter(), Counter()
    for (text,) in collect_rows(
        read_table(spark, data_dir, "posts").select("text").dropna()
    ):
        total_counts.update(brute_force.tags(text))
        clean_counts.update(
            brute_force.tags(text)
            if brute_force.margin(optimal_weights, text) <= 0
            else []
        )
    rows = classifiers.spam_free_hashtag_ranking(spark, data_dir).collect()
    assert {row.tag: row.n_occurrences for row in rows} == total_counts
    assert (
        sum(abs(row.n_clean - clean_counts[row.tag]) for row in rows)
        <= 0.06 * total_counts.total()
    )
    rows.sort(key=lambda row: (-row.n_clean, row.tag))
    assert [row.tag_rank for row in rows] == list(range(1, len(rows) + 1))
