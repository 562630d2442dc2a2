"""Loan segmentation by clustering on loan features, as an alternative to region-based risk segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, get, lit, log, when

from loanstrata.functions.numbers import fraction_where
from loanstrata.functions.risk import is_in_default
from loanstrata.session import run_concurrently
from loanstrata.sources.extract import Extract
from loanstrata.sources.scratch import materialize

FEATURE_COLUMNS = ("log_principal", "mean_rate", "default_share")


def loan_traits(events: DataFrame) -> DataFrame:
    """Compute log principal, mean interest rate and default share for each loan with a valid principal and rate."""
    principal = col("principal_amount")
    rate = col("interest_rate")
    return (
        events.groupBy("loan_id")
        .agg(
            log(avg(when(principal > 0, principal))).alias("log_principal"),
            avg(when(rate.between(0, 1), rate)).alias("mean_rate"),
            fraction_where(is_in_default()).alias("default_share"),
        )
        .dropna()
    )


def assign_segments(
    features: DataFrame, num_segments: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each loan a ``segment`` using k-means on the standardized features.

    Uses the lowest-cost fit of ``num_runs`` random initializations. Segments are numbered from 0 by ascending default share.
    """
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("segment", lit(None).cast("bigint"))

    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="traits"
    ).transform(features)
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    models = run_concurrently(
        features.sparkSession,
        lambda run: KMeans(
            k=num_segments, seed=seed + run, maxIter=50, tol=0.01, solver="row"
        ).fit(scaled),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, "prediction").cast("bigint")
    return best_model.transform(scaled).select(
        *features.columns, segment.alias("segment")
    )


def loan_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster loans into segments (five by default) by principal, interest rate and default share."""
    return assign_segments(loan_traits(Extract(spark, data_dir).events()), num_segments)
