"""Cluster providers by dose volume, late reporting rate and funding mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.plans.gold import PERFORMANCE_KEY
from doseledger.session import truncate_lineage, map_concurrently

FEATURES = ("log_doses", "late_share", "nip_funded_pct")


def provider_segments(
    performance: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Run k-means on the standardised features, keeping the lowest-cost run to guard against poor local optima."""
    doses = F.col("total_doses_administered")
    providers = truncate_lineage(
        performance.select(
            *PERFORMANCE_KEY,
            F.ln(doses).alias("log_doses"),
            (F.col("late_reports_count") / doses).alias("late_share"),
            "nip_funded_pct",
        )
    )
    moments = providers.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev
    ]
    if not scaled:
        return providers.withColumn("segment", F.lit(0).cast("bigint"))
    vectors = providers.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
        )
        for seed in range(num_runs)
    ]
    models = map_concurrently(
        vectors.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(
        *providers.columns, F.col("segment").cast("bigint")
    )
