"""Customer segments from k-means over order count, spend and average line value.

Features are ``log1p`` of the three profile metrics (spend is heavy tailed and
a reseller account would otherwise pull a centre of its own), standardized to
unit variance. Identical profiles may come as one row with a weight. MLlib's
k-means runs Lloyd iterations as distributed aggregations until the centres move
less than ``tolerance``; only the k centres travel to the driver. Segment ids are
renumbered by centre spend, so segment 0 is the lowest-spending group whatever order
the algorithm found the clusters in.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.profiles import expand_copies
from basketry.sources.storage import cut_lineage

FEATURES = ["total_orders", "total_spent", "avg_order_value"]


def customer_segments(
    profiles: DataFrame,
    k: int = 4,
    seed: int = 7,
    max_iter: int = 1000,
    tolerance: float = 1e-4,
    weight: str | None = None,
) -> DataFrame:
    """``(user_id, total_orders, total_spent, avg_order_value, segment)`` per profile row.

    With ``weight`` (a count of identical profiles, such as ``copies``), each row
    stands for that many profiles in the scaling and the clustering, and is
    repeated that many times in the result. Raises if the centres still move after
    ``max_iter`` iterations. The profiles are computed once and stored.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    stored = cut_lineage(profiles.select("user_id", *FEATURES, *([weight] if weight else [])))
    logged = stored.select(
        "*",
        w.alias("_w"),
        *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_log_{c}") for c in FEATURES],
    )
    # Weighted mean and standard deviation of each feature: one row to the driver.
    moments = logged.agg(
        F.sum("_w").alias("_n"),
        *[F.sum(F.col("_w") * F.col(f"_log_{c}")).alias(f"_s_{c}") for c in FEATURES],
        *[F.sum(F.col("_w") * F.col(f"_log_{c}") ** 2).alias(f"_q_{c}") for c in FEATURES],
    ).first()
    scaled_cols = []
    for c in FEATURES:
        mean = moments[f"_s_{c}"] / moments["_n"]
        spread = max(moments[f"_q_{c}"] / moments["_n"] - mean * mean, 0.0) ** 0.5 or 1.0
        scaled_cols.append(((F.col(f"_log_{c}") - F.lit(mean)) / F.lit(spread)).alias(f"_z_{c}"))
    scaled = VectorAssembler(inputCols=[f"_z_{c}" for c in FEATURES], outputCol="_features").transform(
        logged.select("*", *scaled_cols)
    )
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tolerance, featuresCol="_features",
        predictionCol="_cluster", weightCol="_w",
    ).fit(scaled)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"the segments' centres still move after {max_iter} iterations")
    clustered = model.transform(scaled)
    # One row per cluster: renumber clusters by their mean spend.
    order = [
        r._cluster
        for r in clustered.groupBy("_cluster")
        .agg((F.sum(F.col("_w") * F.col("total_spent")) / F.sum("_w")).alias("_spend"))
        .orderBy("_spend", "_cluster")
        .collect()
    ]
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    labelled = clustered.select(
        "user_id",
        *FEATURES,
        relabel[F.col("_cluster")].cast("int").alias("segment"),
        *([F.col(weight).alias("copies")] if weight else []),
    )
    return expand_copies(labelled, spread=True) if weight else labelled
