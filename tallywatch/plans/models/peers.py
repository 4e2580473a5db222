"""Client clustering and tier inference based on payment behaviour rather than commercial records."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    stddev_pop,
    when,
    xxhash64,
    zeroifnull,
)

from tallywatch import policy
from tallywatch.functions.measures import matches_count_filter, aggregate_measures
from tallywatch.functions.numbers import log_abs_amount
from tallywatch.operators.joins import union_all
from tallywatch.operators.population import (
    join_client_tiers,
    filter_eligible,
    drop_nulls,
)
from tallywatch.session import run_concurrently
from tallywatch.sources import Source, Warehouse, materialize


def client_behaviour_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster clients with k-means on payment count, payment size, deposit share and alert share.

    The four features are computed from eligible payments and standardised for equal weighting.
    Cluster IDs are arbitrary and may change with the data or the ``seed``.
    """
    warehouse = Warehouse(spark, source)
    payments = filter_eligible(
        drop_nulls(warehouse.payments(), "client_id"), warehouse.excluded_accounts
    )
    features = {
        "log_txns": log(count("*")),
        "log_amount": avg(log_abs_amount("amount_usd")),
        "deposit_share": _share(col("txn_type") == "DEPOSIT"),
        "alert_share": _share(matches_count_filter("alerts")),
    }
    clients = payments.groupBy("client_id").agg(
        *(expr.alias(name) for name, expr in features.items())
    )
    clients = materialize(clients, "client-features")
    if clients.isEmpty():
        return clients.withColumn("cluster_id", lit(0))

    stats = clients.agg(
        *(array(avg(name), stddev_pop(name)) for name in features)
    ).first()
    scaled = [
        (col(name) - mean) / (std or 1.0) for name, (mean, std) in zip(features, stats)
    ]
    features_df = clients.withColumn("features", array_to_vector(array(*scaled)))
    # The default block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=clusters, seed=seed, tol=1e-2, solver="row", predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def client_tier_inference(
    spark: SparkSession, source: Source, *, folds: int = 3
) -> DataFrame:
    """Predict each client's probability of being ``ENT_T1`` versus ``T24`` from payment features.

    Scores suggest a tier for ``OTH`` clients and help identify mislabelled clients in other tiers.
    Clients are split into ``folds`` folds, each scored by a model trained on the remaining folds.
    """
    warehouse = Warehouse(spark, source)
    features_df = _build_client_features(drop_nulls(warehouse.payments(), "client_id"))
    clients = join_client_tiers(features_df, warehouse.client_segments).withColumns(
        {
            "label": when(col("tier") == "ENT_T1", 1.0).when(col("tier") == "T24", 0.0),
            "fold": pmod(xxhash64("client_id"), lit(folds)),
        }
    )
    clients = materialize(clients, "client-features")
    clients = clients.withColumn("features", array_to_vector(clients.features))
    predictions = run_concurrently(
        spark, *(partial(_score_fold, clients, fold) for fold in range(folds))
    )
    return union_all(*predictions)


def _build_client_features(payments: DataFrame) -> DataFrame:
    log_amount = log_abs_amount("amount_usd")
    features = [
        log(count("*")),
        avg(log_amount),
        stddev_pop(log_amount),
        _share(col("amount_usd").isNull()),
        _share(matches_count_filter("alerts")),
        *(_share(col("txn_type") == txn_type) for txn_type in policy.MONITORED_TYPES),
    ]
    return payments.groupBy("client_id").agg(
        *aggregate_measures("txns"), array(*map(zeroifnull, features)).alias("features")
    )


def _score_fold(clients: DataFrame, fold: int) -> DataFrame:
    holdout_df = clients.where(clients.fold == fold)
    train_df = clients.where((clients.fold != fold) & clients.label.isNotNull())
    if train_df.isEmpty():
        predictions = holdout_df.withColumn("score", lit(0.5))
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        score = vector_to_array(col("probability"))[1]
        predictions = model.transform(holdout_df).withColumn("score", score)
    return predictions.select("client_id", "tier", "txns", "score")


def _share(condition: Column) -> Column:
    return count_if(condition) / count("*")
