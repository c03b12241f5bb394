"""Logistic regression on a ``features`` column of type ``array<double>``."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    exp,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

MAX_ITERATIONS = 30
REGULARISATION = 1e-3
TOLERANCE = 1e-4


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` column, casting booleans to 0 or 1 and replacing nulls with 0."""
    return array(*(zeroifnull(feature.cast("double")) for feature in features)).alias(
        "features"
    )


def fit_classifier(
    examples: DataFrame, label: str, size: int
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean column ``label`` from ``size`` features.

    One all-zero example per class is added, as in Laplace smoothing. This has a negligible effect on real data,
    and yields a usable model when the input is empty or contains only one class.
    """
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), size), col("id") == 1
    )
    training_df = (
        examples.select("features", label)
        .union(pseudo_examples)
        .select(
            array_to_vector("features").alias("features"),
            col(label).cast("double").alias("label"),
        )
    )
    return LogisticRegression(
        maxIter=MAX_ITERATIONS, regParam=REGULARISATION, tol=TOLERANCE
    ).fit(training_df)


def predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability as a native column expression, so scoring stays in whole-stage codegen."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def out_of_fold_probability(
    examples: DataFrame, label: str, size: int, key_col: str, num_folds: int
) -> Column:
    """Predict each example's probability with a model trained on the other folds, assigned by hashing ``key_col``."""
    fold = pmod(xxhash64(key_col), lit(num_folds))
    wrap_thread_target = inheritable_thread_target(examples.sparkSession)
    with ThreadPoolExecutor(num_folds) as pool:
        training_sets = (
            examples.filter(fold != holdout) for holdout in range(num_folds)
        )
        futures = [
            pool.submit(wrap_thread_target(fit_classifier), df, label, size)
            for df in training_sets
        ]
    return coalesce(
        *(
            when(fold == holdout, predict_probability(future.result()))
            for holdout, future in enumerate(futures)
        )
    )


def log_odds(positives: Column, total: Column) -> Column:
    """Return the smoothed log odds of ``positives`` in ``total`` trials, or 0 if there are no trials."""
    return log1p(positives) - log1p(total - positives)
