"""Groups of assets alike in volatility, size and trading."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.functions.numeric import is_finite
from volatix.operators.scaling import fit_scaling, scaled
from volatix.plans.history import history_profile
from volatix.plans.snapshot import latest_snapshot_per_asset
from volatix.session import fresh_dir
from volatix.sources.sinks import write_table

MEASURES = ["percent_sd", "market_cap_usd", "volume_usd_24h"]


def peer_groups(assets: DataFrame, groups: int = 5, starts: int = 12, seed: int = 101) -> DataFrame:
    """``assets`` (symbol and ``MEASURES``, all above 0) with risk_group, 1 the calmest.

    Positions are standardized logarithms of the measures. K-means runs from
    several starts until no centre moves, and the split with the smallest sum of
    squared distances counts. Fewer different positions than ``groups`` give fewer
    groups. ``assets`` is read many times, so it should be a stored table.
    """
    logs = assets.select("symbol", *MEASURES, *[F.log(m).alias(f"_{m}") for m in MEASURES])
    if logs.isEmpty():
        return assets.select("symbol", F.lit(1).alias("risk_group"), *MEASURES)
    stats = fit_scaling(logs, [f"_{m}" for m in MEASURES])
    places = logs.withColumns({m: scaled(m, *of) for m, of in stats.items()})
    placed = VectorAssembler(inputCols=list(stats), outputCol="_place").transform(places).cache()

    def split(start: int) -> KMeansModel:
        return KMeans(featuresCol="_place", predictionCol="_group", k=groups, seed=seed + start, maxIter=500, tol=1e-9).fit(placed)

    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            best = min(pool.map(split, range(starts)), key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
    finally:
        placed.unpersist()
    used = [i for i, size in enumerate(best.summary.clusterSizes) if size]
    order = sorted(used, key=lambda i: best.clusterCenters()[i][0])
    number = F.array_position(F.array(*map(F.lit, order)), F.col("_group")).cast("int")
    return best.transform(placed).select("symbol", number.alias("risk_group"), *MEASURES)


def risk_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five groups of assets alike in relative price deviation, market value and traded volume.

    Assets without a finite value above 0 in each of the three are left out.
    """
    both = latest_snapshot_per_asset(spark, data_dir).join(history_profile(spark, data_dir).select("symbol", "percent_sd"), "symbol")
    for measure in MEASURES:
        both = both.where(is_finite(measure) & (F.col(measure) > 0))
    return peer_groups(write_table(both.select("symbol", *MEASURES), f"{fresh_dir(spark, 'risk_peer_groups')}/assets"))
