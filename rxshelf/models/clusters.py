"""Clustering of medicines by seasonal demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.demand.seasons import season_profiles
from rxshelf.functions.dates import SEASONS
from rxshelf.functions.draws import DEFAULT_SEED
from rxshelf.operators.parallel import map_concurrently
from rxshelf.scratch import materialize


def seasonal_demand_clusters(
    sales: DataFrame,
    k: int = 5,
    min_sales: int = 30,
    restarts: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return seasonal unit shares and a `cluster_id` for medicines with at least `min_sales` sales.

    K-means on the shares can converge to a poor local optimum, so it is run with several seeds and
    the model with the lowest training cost is used.
    """
    shares = {
        f"{season.lower()}_share": F.col(season) / F.col("units") for season in SEASONS
    }
    eligible = season_profiles(sales).where(F.col("transactions") >= min_sales)
    profiles = materialize(eligible.withColumns(shares).select("medicine_id", *shares))
    if profiles.select(*shares).distinct().limit(2).count() < 2:
        return profiles.withColumn("cluster_id", F.lit(0).cast("long"))

    features = profiles.withColumn("features", array_to_vector(F.array(*shares)))
    models = map_concurrently(
        sales.sparkSession,
        range(seed, seed + restarts),
        lambda run_seed: KMeans(k=k, seed=run_seed, maxIter=50).fit(features),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    cluster_id = F.col("prediction").cast("long").alias("cluster_id")
    return best_model.transform(features).select(*profiles.columns, cluster_id)
