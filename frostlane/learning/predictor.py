"""Train, persist, apply and evaluate linear models using a time-based train/test split."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostlane.errors import StoreError
from frostlane.functions.numbers import clip
from frostlane.learning.history import (
    NO_FOLD,
    assign_fold,
    compute_target_stats,
    with_target_encoding,
)
from frostlane.sources.scratch import Scratch
from frostlane.sources.store import Release, TableStore
from frostlane.sources.tables import Tables

# Models train on outcomes finalised before this date. Examples starting on or after it are held out.
HOLD_OUT_FROM = date(2026, 4, 1)

REGULARISATION = 0.001

# Round fitted parameters to remove floating-point noise caused by parallel summation order.
STORED_DIGITS = 8


class Probability:
    """A binary outcome, modelled with logistic regression."""

    # Fallback for an empty training set.
    default_mean = 0.5

    def target(self, outcome: Column) -> Column:
        """Cast the outcome to a numeric training target."""
        return outcome.cast("double")

    def estimator(self) -> LogisticRegression:
        """Return the Spark ML estimator used to fit the weights."""
        return LogisticRegression(labelCol="target", regParam=REGULARISATION, tol=1e-5)

    def constant_score(self, mean: float) -> float:
        """Return the intercept-only score: the log odds of the clipped target mean."""
        positive_rate = min(max(mean, 0.01), 0.99)
        return math.log(positive_rate / (1 - positive_rate))

    def prediction(self, score: Column) -> Column:
        """Convert a linear score to a probability."""
        return 1 / (1 + F.exp(-score))

    def quality(self, predictions_df: DataFrame, _training_median: float) -> DataFrame:
        """Compute ROC AUC from a probability histogram with at most 10,001 bins."""
        histogram_df = predictions_df.groupBy(
            F.round("prediction", 4).alias("bin")
        ).agg(
            F.count_if("outcome").alias("yes"),
            F.count_if(~F.col("outcome")).alias("no"),
        )
        negatives_below = F.sum("no").over(Window.orderBy("bin")) - F.col("no") / 2
        return histogram_df.withColumn("outranked", negatives_below).selectExpr(
            "coalesce(sum(yes + no), 0) AS held_out_rows",
            "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS area_under_roc",
        )


class Duration:
    """A duration in hours, modelled on a log scale so that predictions stay positive."""

    default_mean = math.log(24)

    # Clip predictions to between one minute and one year to guard against extreme inputs.
    score_range = (math.log(1 / 60), math.log(24 * 365))

    def target(self, outcome: Column) -> Column:
        """Log-transform the outcome to get the training target."""
        return F.log(outcome)

    def estimator(self) -> LinearRegression:
        """Return the Spark ML estimator used to fit the weights."""
        return LinearRegression(
            labelCol="target", regParam=REGULARISATION, solver="normal"
        )

    def constant_score(self, mean: float) -> float:
        """Return the intercept-only score: the target mean."""
        return mean

    def prediction(self, score: Column) -> Column:
        """Convert a linear score to hours."""
        return F.exp(clip(score, *self.score_range))

    def quality(self, predictions_df: DataFrame, training_median: float) -> DataFrame:
        """Compute the mean absolute error of the model and of a training-median baseline."""
        outcome = F.col("outcome")
        return predictions_df.agg(
            F.count("*").alias("held_out_rows"),
            F.avg(F.abs(outcome - F.col("prediction"))).alias("mean_absolute_error"),
            F.avg(F.abs(outcome - math.exp(training_median))).alias("error_of_median"),
        )


@dataclass(frozen=True)
class Predictor:
    """Specification of a model's target and features.

    `examples` takes the tables and the holdout start date. It returns `row_id`, the `outcome`
    (null if unknown), the numeric `features`, the keys of the target encoding hierarchies in
    `ladders`, and the flags `settled` (training rows) and `held_out` (rows to score).
    """

    name: str
    kind: Probability | Duration
    examples: Callable[[Tables, date], DataFrame]
    row_id: str
    prediction: str
    outcome: str
    features: tuple[str, ...]
    ladders: Mapping[str, tuple[str, ...]]
    prior_cases: float


@dataclass(frozen=True)
class Model:
    """Fitted weights and target statistics, plus the `release` with the target encoding data."""

    predictor: Predictor
    release: Release
    mean: float
    median: float
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def load(cls, predictor: Predictor, release: Release) -> "Model":
        """Load the model that `train` published in a release."""
        if predictor.name not in release.notes:
            raise StoreError(f"{release.root} has no model named {predictor.name}")
        return cls(predictor, release, **release.notes[predictor.name])

    def with_history(self, df: DataFrame) -> DataFrame:
        """Add target-encoded features to a DataFrame that has a `fold` column."""
        hierarchies = self.predictor.ladders
        prior_weight = self.predictor.prior_cases
        return with_target_encoding(
            df, self._records, hierarchies, self.mean, prior_weight
        )

    def _records(self, key: str) -> DataFrame:
        return self.release.read(f"{self.predictor.name}_records", [key])

    def score(self, examples_df: DataFrame) -> DataFrame:
        """Return the ID, prediction and outcome (if known) of each holdout example."""
        predictor = self.predictor
        df = self.with_history(
            examples_df.where("held_out").withColumn("fold", F.lit(NO_FOLD))
        )
        terms = [
            _imputed_feature(name) * weight for name, weight in self.weights.items()
        ]
        prediction = predictor.kind.prediction(sum(terms, F.lit(self.intercept)))
        return df.select(
            predictor.row_id, prediction.alias(predictor.prediction), predictor.outcome
        )


def train(predictor: Predictor, examples_df: DataFrame, store: TableStore) -> None:
    """Fit on the `settled` examples and publish the weights and target encoding statistics.

    Falls back to an intercept-only model if there are fewer than two distinct target values.
    """
    kind = predictor.kind
    train_df = examples_df.where(
        F.col("settled") & F.isnotnull(predictor.outcome)
    ).withColumns(
        {
            "target": kind.target(F.col(predictor.outcome)),
            "fold": assign_fold(predictor.row_id),
        }
    )
    keys = dict.fromkeys(
        key for hierarchy in predictor.ladders.values() for key in hierarchy
    )
    summary_df = train_df.agg(
        F.coalesce(F.round(F.avg("target"), STORED_DIGITS), F.lit(kind.default_mean)),
        F.coalesce(F.percentile_approx("target", 0.5), F.lit(kind.default_mean)),
        F.min("target") < F.max("target"),
    )
    stats_df = compute_target_stats(train_df, keys)
    with store.publish() as draft:
        draft.drop(f"{predictor.name}_records")
        _, (mean, median, has_variance) = draft.write_all(
            lambda: draft.append_partitioned(
                f"{predictor.name}_records", stats_df, F.col("key")
            ),
            summary_df.first,
        )
        model = Model(
            predictor, draft, mean, median, kind.constant_score(mean), weights={}
        )
        if has_variance:
            model = _fit_weights(model, train_df)
        stored_fields = ("mean", "median", "intercept", "weights")
        draft.notes[predictor.name] = {
            name: getattr(model, name) for name in stored_fields
        }


def train_and_score(
    predictor: Predictor,
    tables: Tables,
    store: TableStore,
    hold_out_from: date = HOLD_OUT_FROM,
) -> DataFrame:
    """Train and persist the model, then return its predictions for the holdout set.

    Publishes the predictions as `<name>_scores` and the evaluation metrics as `<name>_quality`.
    """
    with Scratch(store.spark, predictor.name) as scratch:
        examples_df = scratch.save(predictor.examples(tables, hold_out_from))
        train(predictor, examples_df, store)
        model = Model.load(predictor, store.current())
        with store.publish() as draft:
            scores_df = draft.replace(
                f"{predictor.name}_scores", model.score(examples_df)
            )
            eval_df = scores_df.toDF("id", "prediction", "outcome").where(
                "outcome IS NOT NULL"
            )
            draft.replace(
                f"{predictor.name}_quality",
                predictor.kind.quality(eval_df, model.median),
            )
    return scores_df


def _fit_weights(model: Model, train_df: DataFrame) -> Model:
    feature_names = [*model.predictor.features, *model.predictor.ladders]
    vector = array_to_vector(F.array(*map(_imputed_feature, feature_names))).alias(
        "features"
    )
    features_df = model.with_history(train_df).select("target", vector)
    fitted = model.predictor.kind.estimator().fit(features_df)
    weights = dict(
        zip(feature_names, fitted.coefficients.toArray().round(STORED_DIGITS).tolist())
    )
    return replace(
        model, intercept=round(fitted.intercept, STORED_DIGITS), weights=weights
    )


def _imputed_feature(name: str) -> Column:
    """Impute nulls with zero. Features are constructed so that zero is a typical value."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))
