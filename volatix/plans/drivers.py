"""Which inputs the saved risk models rely on, measured by shuffling them.

If a model gets worse when one input's values are dealt out at random among the
assets, it relies on that input. Nothing is trained for this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volatix.plans.risk import RISK_MODELS, SEED, Settings, assembled, trained_models

DRIVERS = "model string, feature string, n_test long, accuracy double, accuracy_drop double, driver_rank int"


def shuffled(rows: DataFrame, columns: list[str], times: int, seed: int) -> DataFrame:
    """``rows`` (symbol and ``columns``) once as they are and ``times`` times for each column, with its values shuffled.

    ``shuffled`` is the position of that column, null for the rows as they are,
    and ``turn`` numbers the copies. A shuffle uses every value once. It depends
    on the symbols and the seed, not on the order of rows. Other columns stay.
    """
    turns = F.explode(F.sequence(F.lit(0), F.lit(len(columns) * times))).alias("turn")
    copies = rows.select("*", F.array(*columns).alias("_values"), turns)
    copies = copies.withColumn("shuffled", F.when(F.col("turn") > 0, (F.col("turn") - 1) % len(columns)))
    in_turn = Window.partitionBy("turn")
    placed = copies.withColumn("_place", F.row_number().over(in_turn.orderBy("symbol")))
    drawn = F.row_number().over(in_turn.orderBy(F.xxhash64(F.lit(seed), "turn", "symbol"), "symbol"))
    given = copies.select("turn", drawn.alias("_place"), F.get("_values", "shuffled").alias("_given"))
    # Spark takes the copies for as small as ``rows``, and would gather them in one place to send them to all tasks.
    dealt = placed.join(given.hint("merge"), ["turn", "_place"])
    own = {c: F.when(F.col("shuffled") == i, F.col("_given")).otherwise(F.col(c)) for i, c in enumerate(columns)}
    return dealt.withColumns(own).drop("_values", "_place", "_given")


def risk_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: Settings | None = None, times: int = 10, seed: int = SEED
) -> DataFrame:
    """How much accuracy each risk model loses on the held-out assets when one feature is shuffled.

    One row per model and feature. ``accuracy_drop`` is the model's accuracy less
    its mean accuracy over ``times`` shuffles; ``driver_rank`` 1 has the largest.
    Without held-out assets both measures are null.
    """
    trained = trained_models(spark, data_dir, out_dir, settings)
    held_out, found = trained.prepared.matrix.where("held_out"), []
    for model in RISK_MODELS:
        columns = [f"{f}_z" for f in model.features]
        copies = shuffled(held_out.select("symbol", "avg_volatility", *columns), columns, times, seed)
        predicted = trained.fitted[model.name].transform(assembled(copies, model))
        right = F.count_if(F.col(f"_p_{model.name}") == F.col("avg_volatility"))
        # One row for each feature, and one for the rows as they are.
        counts = {r["shuffled"]: r for r in predicted.groupBy("shuffled").agg(F.count("*").alias("n"), right.alias("right")).collect()}
        n = counts[None]["n"] if counts else 0
        lost = [times * counts[None]["right"] - counts[i]["right"] if n else 0 for i in range(len(columns))]
        for rank, i in enumerate(sorted(range(len(columns)), key=lambda i: -lost[i]), 1):
            measures = (counts[None]["right"] / n, lost[i] / (times * n)) if n else (None, None)
            found.append((model.name, model.features[i], n, *measures, rank))
    return spark.createDataFrame(found, DRIVERS)
