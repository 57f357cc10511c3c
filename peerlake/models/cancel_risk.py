"""Predict an order's cancellation probability from features available when it is placed."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.clock import local_hour
from peerlake.functions.statuses import CANCELLED_STATUSES, is_completed
from peerlake.functions.trades import LOCAL_FIAT, SELL, STABLECOIN, counterparty
from peerlake.operators.joins import join_lookup
from peerlake.runtime import run_concurrently
from peerlake.sources.files import Location, staging_folder

# Pseudo-count used to smooth a counterparty's cancellation rate toward the base rate.
PRIOR_ORDERS = 10
# Out-of-fold target encoding prevents label leakage: each training order uses only its
# counterparty's history from the other folds.
FOLDS = 5
HOURS_PER_SHIFT = 6
REGULARIZATION = 0.005


def was_cancelled() -> Column:
    """Return true for cancelled orders, false for completed orders and null otherwise."""
    is_cancelled = F.col("order_status").isin(*CANCELLED_STATUSES)
    return F.when(is_cancelled, True).when(is_completed(), False)


@dataclass(frozen=True)
class CancelRiskModel:
    """Logistic regression on side, role, market, time of day, order size and counterparty history.

    The mean log order size per fiat and the history per counterparty grow with the data, so they
    are saved as lookup tables alongside the coefficients and joined to the orders. Unless the
    training data has both classes, no regression is fitted and every order gets the base rate.
    """

    folder: Location
    base_rate: float
    regression: LogisticRegressionModel | None = None

    @classmethod
    def train(cls, ledger: DataFrame, folder: Location) -> Self:
        """Train on completed and cancelled orders, and save the model to a new folder."""
        labeled_df = ledger.withColumn("_label", was_cancelled().cast("int")).dropna(
            subset="_label"
        )
        n_orders, n_cancelled = labeled_df.agg(
            F.count("*"), F.count_if(F.col("_label") == 1)
        ).first()
        with staging_folder(folder.sibling("_staging")) as staging:
            staged_model = cls(
                staging / "model", base_rate=(n_cancelled + 1) / (n_orders + 2)
            )
            (staged_model.folder / "base_rate.json").create_text(
                json.dumps(staged_model.base_rate)
            )
            if 0 < n_cancelled < n_orders:
                staged_model._fit(_with_input_features(labeled_df))
            staging.release("model", folder)
        # Reload, since a freshly fitted model references the session and cannot be sent to tasks.
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Location) -> Self:
        """Load a saved model."""
        model_path = folder / "regression"
        regression = (
            LogisticRegressionModel.load(model_path.uri)
            if model_path.exists()
            else None
        )
        return cls(
            folder, json.loads((folder / "base_rate.json").read_text()), regression
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add cancel_risk, a non-null probability from 0 to 1. Does not use order_status."""
        if self.regression is None:
            return orders.withColumn("cancel_risk", F.lit(self.base_rate))
        features_df = self._with_features(
            self._with_tables(_with_input_features(orders))
        )
        scored_df = self.regression.transform(features_df)
        risk = vector_to_array(F.col("probability"))[1]
        return scored_df.select(*orders.columns, risk.alias("cancel_risk"))

    def _fit(self, train_df: DataFrame) -> None:
        folds_df = train_df.withColumn(
            "_fold", F.pmod(F.xxhash64("order_number"), FOLDS).cast("int")
        )
        counters = {"_orders": F.lit(1), "_cancelled": F.col("_label")}
        aggs = [F.sum(value).alias(name) for name, value in counters.items()]
        aggs += [
            _sum_per_fold(value).alias(f"{name}_by_fold")
            for name, value in counters.items()
        ]
        history_df = folds_df.dropna(subset="_name").groupBy("_name").agg(*aggs)
        avg_sizes_df = train_df.groupBy("_fiat").agg(
            F.avg("_log_value").alias("_usual_log_value")
        )
        run_concurrently(
            self.folder.spark,
            lambda: history_df.write.parquet((self.folder / "records").uri),
            lambda: avg_sizes_df.write.parquet((self.folder / "sizes").uri),
        )

        out_of_fold = {
            name: F.col(name) - F.get(f"{name}_by_fold", "_fold") for name in counters
        }
        features_df = self._with_features(
            self._with_tables(folds_df).withColumns(out_of_fold)
        )
        estimator = LogisticRegression(
            labelCol="_label", regParam=REGULARIZATION, tol=1e-4
        )
        regression = estimator.fit(features_df.select("features", "_label"))
        regression.save((self.folder / "regression").uri)

    def _with_tables(self, orders: DataFrame) -> DataFrame:
        for table, join_key in (("sizes", "_fiat"), ("records", "_name")):
            lookup_df = self.folder.spark.read.parquet((self.folder / table).uri)
            orders = join_lookup(orders, lookup_df, join_key, salt_by="order_number")
        return orders

    def _with_features(self, orders: DataFrame) -> DataFrame:
        hour_bucket = F.floor(local_hour(F.col("create_time")) / HOURS_PER_SHIFT)
        centered_log_size = F.col("_log_value") - F.col("_usual_log_value")
        excess_cancellations = F.col("_cancelled") - self.base_rate * F.col("_orders")
        features = [
            F.upper(F.trim("trade_type")) == SELL,
            F.upper(F.trim("advertisement_role")) == "TAKER",
            F.col("_fiat") != LOCAL_FIAT,
            F.lower(F.trim("asset")) != STABLECOIN,
            *(hour_bucket == bucket for bucket in range(24 // HOURS_PER_SHIFT)),
            # Soft-clip with tanh so that an outlier, such as a mistyped price, cannot dominate.
            4 * F.tanh(centered_log_size / 4),
            excess_cancellations / (F.col("_orders") + PRIOR_ORDERS),
        ]
        values = F.array(
            *(F.coalesce(value.cast("double"), F.lit(0.0)) for value in features)
        )
        return orders.withColumn("features", array_to_vector(values))


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of cancel_risk on labeled orders, or None if either class is missing."""
    labeled_df = scored_df.select(
        was_cancelled().cast("double").alias("label"), "cancel_risk"
    ).dropna()
    if labeled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="cancel_risk").evaluate(
        labeled_df
    )


def _with_input_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "_name": counterparty(),
            "_fiat": F.lower(F.trim("fiat")),
            "_log_value": F.log(F.col("total_price").cast("double")),
        }
    )


def _sum_per_fold(value: Column) -> Column:
    fold_values = [
        F.when(F.col("_fold") == fold, value).otherwise(0) for fold in range(FOLDS)
    ]
    return F.array(*map(F.sum, fold_values))
