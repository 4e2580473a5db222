"""Fraud risk and alert triage scoring models.

Both are logistic regressions on payment features. Payments with identical features and label are
aggregated into one weighted example, so solver iterations never rescan the payments.
"""

from datetime import date
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sort_array, transform

from tallywatch import policy
from tallywatch.functions.dates import start_of_day, trailing_weeks
from tallywatch.functions.measures import matches_count_filter
from tallywatch.functions.rules import parse_fired_rules
from tallywatch.operators.population import filter_eligible_with_tiers
from tallywatch.plans.models.traits import payment_features
from tallywatch.sources import (
    Source,
    VersionedFolder,
    Warehouse,
    materialize,
    scratch_folder,
)

# By default, train on data before the weekly reporting window and score the rest.
DEFAULT_SCORE_FROM = trailing_weeks(policy.DEFAULT_AS_OF).start

_NUM_HASHED_FEATURES = 2**14

# L2 penalty (prior precision per coefficient). Keeps rare features near zero, but not common ones.
_RIDGE_PENALTY = 4.0


class _ModelSpec(NamedTuple):
    """A model's row filter, feature expression, label name and label expression."""

    rows: Column
    traits: Column
    label: str
    outcome: Column


def fraud_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    score_from: date = DEFAULT_SCORE_FROM,
    train: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Predict the fraud probability of eligible payments on or after ``score_from``.

    The model is trained on earlier payments and saved as a new version in ``output``. If
    ``train`` is false, the latest saved version is loaded instead.
    """
    spec = _ModelSpec(
        lit(True), payment_features(), "is_fraud", matches_count_filter("frauds")
    )
    return _train_and_score(Warehouse(spark, source), spec, score_from, train, output)


def alert_triage_model(
    spark: SparkSession,
    source: Source,
    *,
    score_from: date = DEFAULT_SCORE_FROM,
    train: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability of an RFI or rejection for alerts on or after ``score_from``.

    Uses the fired rules in addition to the payment features. Training and persistence work as in
    :func:`fraud_risk_model`.
    """
    rule_features = transform(
        sort_array(parse_fired_rules()), lambda rule: concat(lit("rule="), rule)
    )
    features = concat(payment_features(), rule_features)
    spec = _ModelSpec(
        col("is_alert"), features, "actioned", matches_count_filter("actioned")
    )
    return _train_and_score(Warehouse(spark, source), spec, score_from, train, output)


def fit(examples: DataFrame, label_col: str) -> PipelineModel:
    """Fit a logistic regression predicting the boolean ``label_col`` from the ``traits`` column."""
    weighted_examples = examples.groupBy(
        "traits", col(label_col).cast("double").alias("label")
    ).agg(count("*").cast("double").alias("weight"))
    # A pseudocount of 0.5 per class keeps the fit defined when one or both classes are missing.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "CAST(array() AS array<string>) AS traits",
        "CAST(id AS double) AS label",
        "0.5D AS weight",
    )
    training_set = materialize(weighted_examples.unionByName(prior), "training-set")
    total_weight = training_set.agg(F.sum("weight")).first()[0]
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        rawPredictionCol="",
        regParam=_RIDGE_PENALTY / total_weight,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(training_set)


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model version from ``model_dir``."""
    latest = VersionedFolder(spark, model_dir).latest()
    if latest is None:
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return PipelineModel.load(f"{latest.path}/model")


def _train_and_score(
    tables: Warehouse,
    spec: _ModelSpec,
    score_from: date,
    train: bool,
    output: str | None,
) -> DataFrame:
    payments = tables.payments().where(spec.rows)
    lookups = tables.excluded_accounts, tables.client_segments

    def build_examples(period_filter: Column) -> DataFrame:
        eligible = filter_eligible_with_tiers(
            payments.where(period_filter), *lookups, like=payments
        )
        return eligible.withColumns({"traits": spec.traits, spec.label: spec.outcome})

    output = output or scratch_folder(tables.spark, "model")
    in_training_period = col("txn_ts") < start_of_day(score_from)
    if train:
        model = fit(build_examples(in_training_period), spec.label)
        with VersionedFolder(tables.spark, output).new_version(
            score_from.isoformat()
        ) as version:
            model.save(f"{version.path}/model")
    else:
        model = load_model(tables.spark, output)
    score = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(build_examples(~in_training_period)).select(
        "txn_id", "txn_ts", spec.label, score
    )
