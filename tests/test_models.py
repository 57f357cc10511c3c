"""Tests for the models on held-out data and with insufficient training data."""

import numpy as np
import pytest

from peerlake.functions.reviews import LABELS
from peerlake.models.cancel_risk import CancelRiskModel
from peerlake.models.segments import segment_counterparties
from peerlake.models.sentiment import SentimentModel, evaluate, load_or_train_model
from peerlake.queries import analytics, reviews
from peerlake.sources.files import Location
from tests.support import rows
from tests.support.compare import values


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


def assert_sentiment_quality(pairs: list[tuple[str | None, str | None]]) -> None:
    labelled = [
        (label, prediction)
        for label, prediction in pairs
        if label in LABELS and prediction
    ]

    assert len(labelled) >= 100
    assert np.mean([label == prediction for label, prediction in labelled]) >= 0.75
    assert (
        np.mean(
            [prediction == "NEG" for label, prediction in labelled if label == "NEG"]
        )
        >= 0.65
    )


def test_sentiment_quality_on_held_out_reviews(spark, data_dir):
    scored = reviews.review_sentiment_model(spark, data_dir).collect()

    assert_sentiment_quality(
        [(row.sentiment, row.predicted_sentiment) for row in scored]
    )
    assert all(
        row.predicted_sentiment in LABELS and 0 <= row.neg_score <= 1 for row in scored
    )


def test_backfill_fills_only_missing_sentiments(spark, data_dir):
    scored = reviews.review_sentiment_backfill(spark, data_dir).collect()

    assert_sentiment_quality(
        [(row.stored_sentiment, row.predicted_sentiment) for row in scored]
    )
    for _, stored, predicted, is_backfilled, final in scored:
        assert is_backfilled == (stored is None and predicted is not None)
        assert final == (predicted if is_backfilled else stored)


def test_sentiment_quality_on_streamed_reviews(spark, data_dir):
    scored = reviews.review_scoring_stream(spark, data_dir).collect()

    assert_sentiment_quality(
        [(row.sentiment, row.predicted_sentiment) for row in scored]
    )
    assert all(row.alert == (row.predicted_sentiment == "NEG") for row in scored)


def test_nonempty_reviews_default_to_neutral_without_training_data(spark):
    unusable_reviews = [rows.review("a", "bad", "neg"), rows.review("b", "", "NEG")]
    reviews_df = rows.input_frame(spark, "product_reviews", *unusable_reviews)

    scored = SentimentModel.train(reviews_df).score(reviews_df)

    assert values(scored, "predicted_sentiment", "neg_score") == [
        (None, None),
        ("NEUTRAL", 0),
    ]


def test_restart_reuses_saved_model(spark, tmp_path):
    def make_examples(*labels):
        records = map(rows.review, "ab", ["good", "not good"], labels)
        return rows.input_frame(spark, "product_reviews", *records)

    load_or_train_model(spark, tmp_path / "model", make_examples("POS", "NEG"))
    model = load_or_train_model(spark, tmp_path / "model", make_examples("NEG", "POS"))

    metrics = evaluate(model.score(make_examples("POS", "POS")))
    assert (metrics["accuracy"], metrics["precision_POS"], metrics["recall_NEG"]) == (
        0.5,
        1,
        None,
    )


def test_cancel_risk_auc_and_calibration_on_held_out_orders(spark, data_dir):
    scored = analytics.order_cancel_risk(spark, data_dir).toPandas()

    labelled = scored.dropna().astype({"cancelled": bool})
    n_cancelled = labelled.cancelled.sum()
    n_completed = (~labelled.cancelled).sum()
    rank_sum = labelled.cancel_risk.rank()[labelled.cancelled].sum()
    assert (rank_sum - n_cancelled * (n_cancelled + 1) / 2) / (
        n_cancelled * n_completed
    ) >= 0.63
    assert labelled.cancel_risk.mean() == pytest.approx(
        labelled.cancelled.mean(), abs=0.07
    )
    assert scored.cancel_risk.between(0, 1).all()


@pytest.mark.parametrize(
    "statuses", [[], ["COMPLETED"], ["COMPLETED", "CANCELLED"] * 3]
)
def test_cancel_risk_is_never_null_and_does_not_require_status(
    spark, tmp_path, statuses
):
    history = [rows.ledger_trade(str(n), status) for n, status in enumerate(statuses)]
    unseen_trade = rows.ledger_trade("x", asset="?", fiat="?", total_price="-1")
    orders = rows.input_frame(
        spark, "trade_ledger", unseen_trade, {"order_number": "y"}
    )

    ledger = rows.input_frame(spark, "trade_ledger", *history)
    trained_model = CancelRiskModel.train(ledger, Location(spark, tmp_path / "model"))
    model = CancelRiskModel.load(trained_model.folder)

    risks = values(model.score(orders.drop("order_status")), "cancel_risk")
    assert len(risks) == 2 and all(0 <= risk <= 1 for risk in risks)


def test_five_segments_meet_explained_variance_threshold(spark, data_dir):
    segmented = analytics.counterparty_segments(spark, data_dir).toPandas()

    features = segmented[["buy_share", "completed_share"]].assign(
        orders=np.log(segmented.total_orders)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segmented.segment).transform("mean")
    assert sorted(segmented.segment.unique()) == [0, 1, 2, 3, 4]
    assert (residuals**2).to_numpy().sum() <= 0.55 * (features**2).to_numpy().sum()
    feature_groups = segmented.groupby(["total_orders", "buy_share", "completed_share"])
    assert feature_groups.segment.nunique().max() == 1


@pytest.mark.parametrize("habits", [1, 3, 5])
def test_few_distinct_feature_vectors_each_get_own_segment(spark, habits):
    orders = [("crowd", n) for n in range(200)]
    orders += [
        (f"regular-{size}", 0) for size in range(2, habits + 1) for _ in range(size)
    ]
    trades = [
        rows.ledger_trade(str(n), counter_part_nick_name=str(name))
        for n, name in enumerate(orders)
    ]

    segmented = segment_counterparties(rows.input_frame(spark, "trade_ledger", *trades))

    assert set(values(segmented, "segment")) == set(range(habits))
