"""Shared backtesting utilities: train/test split by season, player attributes, model fitting and error metrics."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.text import POSITION_CODES, quote_literal
from scorebook.operators.frames import greatest_per_key
from scorebook.sinks.warehouse import AUDIT, Warehouse

logger = logging.getLogger(__name__)

# Light L2 regularization keeps the fit well defined when features are constant or collinear.
RIDGE_PENALTY = 1e-3
# Safety limit for fits that do not converge. Reaching it logs a warning.
MAX_ITERATIONS = 1000

# Features from the players table, centred on a typical player. Missing or implausible values are imputed as typical.
AGE_FEATURE = "if(year - year(birth_date) BETWEEN 15 AND 50, (year - year(birth_date) - 28) / 10, 0)"
BODY_SIZE_FEATURES = (
    "if(weight BETWEEN 100 AND 350, (weight - 200) / 20, 0)",
    "if(height BETWEEN 55 AND 90, (height - 73) / 3, 0)",
)
POSITION_FEATURES = tuple(
    f"int(position <=> {quote_literal(position)})" for position in POSITION_CODES
)


def with_player_attributes(seasons: DataFrame, players: DataFrame) -> DataFrame:
    """Left-join the attributes from each player's latest record, preserving the row count."""
    latest_players = greatest_per_key(
        players,
        ["player_id"],
        ["loaded_at", "position", "birth_date", "height", "weight"],
    )
    return seasons.join(latest_players.drop("loaded_at"), "player_id", "left")


def hold_out_latest_year(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set (all earlier years) and a test set (the latest year)."""
    latest_year = F.lit(rows.select(F.max("year")).first()[0])
    return rows.where(F.col("year") < latest_year), rows.where(
        F.col("year") == latest_year
    )


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a ridge regression in one pass and return the prediction column. Features and label are SQL expressions."""
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
        _assemble_training_data(train_df, features, label)
    )
    return _linear_predictor(model, features)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return the positive-class probability. The label must include both 0 and 1."""
    estimator = LogisticRegression(
        family="binomial", regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS
    )
    model = estimator.fit(_assemble_training_data(train_df, features, label))
    warn_if_not_converged(
        f"The logistic regression of {label}", model.summary.totalIterations
    )
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def warn_if_not_converged(description: str, iterations: int) -> None:
    """Warn if a fit was stopped by MAX_ITERATIONS rather than by its tolerance."""
    if iterations >= MAX_ITERATIONS:
        logger.warning(
            "%s has not converged after %d iterations.", description, iterations
        )


def report_errors(
    warehouse: Warehouse,
    name: str,
    scored_df: DataFrame,
    model_error: Column,
    baseline_error: Column,
) -> None:
    """Log the MSE and RMSE of a model and its baseline, and write them to the audit table ``<name>_errors``."""
    metrics = scored_df.select(
        F.count("*").alias("predictions"),
        F.avg(model_error**2).alias("model_mse"),
        F.avg(baseline_error**2).alias("baseline_mse"),
    ).selectExpr(
        "*", "sqrt(model_mse) AS model_rmse", "sqrt(baseline_mse) AS baseline_rmse"
    )
    saved_metrics = warehouse.replace_table(AUDIT, f"{name}_errors", metrics)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", name, saved_metrics.first().asDict())


def _assemble_training_data(
    rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    feature_array = F.array(*(F.expr(f"double({feature})") for feature in features))
    return rows.select(
        array_to_vector(feature_array).alias("features"),
        F.expr(f"double({label}) AS label"),
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Build the linear predictor as a native expression, so scoring needs no model serialization or feature vectors."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight!r}D * ({feature})"
        for weight, feature in zip(weights, features, strict=True)
    )
    return F.expr(" + ".join(terms)) + model.intercept
