"""Models over usage: DAU forecast and behaviour segments of users.

Both are fitted with Spark ML on tables that Spark derives from the events:
one row per day for the forecast, one feature-mix vector per user for the
segments.  Neither collects events to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepulse.operators.activity import daily_active_users


def dau_forecast(events: DataFrame, horizon_days: int = 14, stray_share: float = 0.1) -> DataFrame:
    """Forecast DAU for the ``horizon_days`` after the data ends.

    All days between the first and the last one whose DAU reaches
    ``stray_share`` of the median day are history, quiet days included.  Days
    outside come from devices with wrong clocks.  The model is a linear trend
    plus a day-of-week effect, fitted by least squares; the band is +/- 1.96
    residual standard deviations.  A weekday that history lacks has no effect
    of its own.

    Columns: date, dau_forecast, lower, upper, trained_days.
    """
    daily = daily_active_users(events)
    everyone = Window.partitionBy()
    busy = F.when(F.col("dau") >= stray_share * F.col("median_dau"), F.col("date"))
    history = (
        daily.withColumn("median_dau", F.percentile("dau", F.lit(0.5)).over(everyone))
        .select("date", F.col("dau").cast("double").alias("dau"), F.min(busy).over(everyone).alias("first_day"), F.max(busy).over(everyone).alias("last_day"))
        .where(F.col("date").between(F.col("first_day"), F.col("last_day")))
    )
    weekdays = {f"weekday_{k}": (F.dayofweek("date") == k).cast("double") for k in range(2, 8)}
    assembler = VectorAssembler(inputCols=["t", *weekdays], outputCol="features")

    def features(df: DataFrame) -> DataFrame:
        return assembler.transform(df.withColumns({"t": F.datediff("date", "last_day").cast("double"), **weekdays}))

    model = LinearRegression(featuresCol="features", labelCol="dau", regParam=0.0).fit(features(history))
    residual_sd = float(model.summary.rootMeanSquaredError)
    trained = model.summary.numInstances

    future_days = (
        history.agg(F.max("last_day").alias("last_day"))
        .select(
            F.explode(
                F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))
            ).alias("date"),
            "last_day",
        )
    )
    predicted = model.transform(features(future_days))
    band = F.lit(1.96 * residual_sd)
    return predicted.select(
        "date",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("dau_forecast"),
        F.greatest(F.col("prediction") - band, F.lit(0.0)).alias("lower"),
        (F.col("prediction") + band).alias("upper"),
        F.lit(trained).cast("bigint").alias("trained_days"),
    )


def user_usage_segments(events: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster users by the share of their events on each feature.

    Every feature is a dimension of its own; a user's vector holds only the
    features they used.  K-means (Spark ML) groups the vectors.

    Columns: user_id, segment, events, top_feature (the user's most used
    feature, ties by name).
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("feature_id").isNotNull())
    pairs = rows.groupBy("user_id", "feature_id").agg(F.count(F.lit(1)).alias("n"))
    names = StringIndexer(inputCol="feature_id", outputCol="slot", stringOrderType="alphabetAsc").fit(pairs)
    per_user = names.transform(pairs).groupBy("user_id").agg(
        F.sum("n").alias("events"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("feature_id").alias("f"))).getField("f").alias("top_feature"),
        F.sort_array(F.collect_list(F.struct(F.col("slot").cast("int").alias("slot"), F.col("n").alias("n")))).alias("cells"),
    )
    size = len(names.labels)

    @F.udf(VectorUDT())
    def shares(cells, events):
        return Vectors.sparse(size, [(c["slot"], c["n"] / events) for c in cells])

    vectors = per_user.select("user_id", "events", "top_feature", shares("cells", "events").alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(vectors)
    return model.transform(vectors).select(
        "user_id", F.col("segment").cast("int").alias("segment"), "events", "top_feature"
    )
