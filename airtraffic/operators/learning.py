"""Models over the flights table: reported delay, airport regions and arrival times.

Models are Spark ML pipelines: features are indexed and encoded by distributed
estimators and the fit runs on the executors, so training data never gathers on
the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import arc_km, parse_coordinate
from ..functions.text import whole_seconds
from .quantiles import join_null_safe, nearest_rank_quantiles, quantile_columns

DELAY_FEATURES = [
    "airline_code_icao",
    "airport_origin_code_iata",
    "airport_destination_code_iata",
    "aircraft_model_code",
    "run_hour",
    "run_weekday",
]


def delay_examples(flights: DataFrame) -> DataFrame:
    """Labelled rows: the reported delay in whole seconds and only the allowed features."""
    rows = flights.select(
        whole_seconds("time_historical_delay").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in DELAY_FEATURES[:4]],
        F.hour("created_at_ts").cast("string").alias("run_hour"),
        F.dayofweek("created_at_ts").cast("string").alias("run_weekday"),
        F.to_date("created_at_ts").alias("day"),
    )
    return rows.where(F.col("label").isNotNull())


def split_by_last_days(examples: DataFrame, test_days: int = 6) -> tuple[DataFrame, DataFrame]:
    """Test rows are those of the last ``test_days`` distinct dates; the rest train.

    The ranking window runs over distinct dates, one row per day.
    """
    days = examples.select("day").distinct()
    ranked = days.withColumn("r", F.row_number().over(Window.orderBy(F.desc("day"))))
    test_days_df = ranked.where(F.col("r") <= test_days).select("day")
    test = examples.join(test_days_df, "day", "left_semi")
    train = examples.join(test_days_df, "day", "left_anti")
    return train, test


def delay_pipeline(reg: float = 10.0) -> Pipeline:
    """One-hot encoded categories into a ridge regression.

    Unseen categories at prediction time fall into a reserved slot of each
    encoding instead of failing.
    """
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in DELAY_FEATURES]
    ohe = OneHotEncoder(
        inputCols=[f"{c}_i" for c in DELAY_FEATURES], outputCols=[f"{c}_v" for c in DELAY_FEATURES], handleInvalid="keep"
    )
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in DELAY_FEATURES], outputCol="features")
    return Pipeline(stages=[*idx, ohe, vec, LinearRegression(regParam=reg, elasticNetParam=0.0)])


def delay_regression(flights: DataFrame, test_days: int = 6) -> tuple[DataFrame, DataFrame]:
    """Fit on train days, predict test days; returns (summary row, test predictions).

    The summary holds the test row count, the error of always predicting the lower
    median train label, and the model's mean absolute error.
    """
    train, test = split_by_last_days(delay_examples(flights), test_days)
    model = delay_pipeline().fit(train)
    predicted = model.transform(test).select("label", "prediction", *DELAY_FEATURES, "day")
    # The lower median of the train labels, found without sorting them in one task.
    median = nearest_rank_quantiles(train, [], "label", [0.5]).first()["value"]
    summary = predicted.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("label") - F.lit(median))).alias("mae_baseline"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae_model"),
    )
    return summary, predicted


def airport_positions(flights: DataFrame) -> DataFrame:
    """Each airport code with a position and its departures and arrivals.

    Positions are the median of the coordinates reported for the code, which
    tolerates the odd bad row. Airports without a usable position are left out.
    """
    ends = []
    for side, role in (("origin", "departures"), ("destination", "arrivals")):
        ends.append(
            flights.select(
                F.col(f"airport_{side}_code_iata").alias("airport_iata"),
                parse_coordinate(f"airport_{side}_position_latitude").alias("lat"),
                parse_coordinate(f"airport_{side}_position_longitude").alias("lon"),
                F.lit(1 if role == "departures" else 0).alias("departures"),
                F.lit(1 if role == "arrivals" else 0).alias("arrivals"),
            )
        )
    rows = ends[0].unionByName(ends[1]).where(
        F.col("airport_iata").isNotNull() & (F.col("airport_iata") != "") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    return rows.groupBy("airport_iata").agg(
        F.percentile_approx("lat", 0.5, 1000).alias("lat"),
        F.percentile_approx("lon", 0.5, 1000).alias("lon"),
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
    )


def airport_clusters(flights: DataFrame, k: int = 12, seed: int = 11) -> DataFrame:
    """Airports grouped into k regions by k-means on their positions.

    Positions are clustered as points on the unit sphere (x, y, z), so regions do
    not split at the date line. Each airport row carries its region and the
    region's airports, departures and arrivals, and its centre.
    """
    pos = airport_positions(flights)
    la, lo = F.radians("lat"), F.radians("lon")
    xyz = pos.withColumns({"x": F.cos(la) * F.cos(lo), "y": F.cos(la) * F.sin(lo), "z": F.sin(la)})
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="region").fit(vec)
    labelled = model.transform(vec).select("airport_iata", "lat", "lon", "departures", "arrivals", "x", "y", "z", "region")
    regions = labelled.groupBy("region").agg(
        F.count(F.lit(1)).alias("region_airports"),
        F.sum("departures").alias("region_departures"),
        F.sum("arrivals").alias("region_arrivals"),
        F.avg("x").alias("cx"),
        F.avg("y").alias("cy"),
        F.avg("z").alias("cz"),
    )
    centre = regions.select(
        "region", "region_airports", "region_departures", "region_arrivals",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("region_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("region_lon"),
    )
    return labelled.drop("x", "y", "z").join(centre, "region").withColumn("region", F.col("region").cast("int"))


KNOT_KMH = 1.852


def eta_predictions(flights: DataFrame, min_speed_kt: int = 50) -> DataFrame:
    """Predicted arrival of each live row from its history, trail and route.

    History: the arrival estimate the same flight reported in its latest earlier
    run. Rows are first reduced to one per (flight, run), so the window that finds
    the earlier run holds at most one row per run for any flight id, however many
    rows share it.

    Trail and route, used when the flight has no earlier run: the newest usable
    trail point gives the position and time of the fix; the remaining great-circle
    distance to the destination airport is divided by the mean of the trail's
    ground speeds at or above ``min_speed_kt`` (taxiing points left out).

    The reported estimate of the row itself is kept beside the prediction, with
    the difference in minutes; ``method`` says which estimate was used.
    """
    from .nested import usable_trail

    reported = whole_seconds("time_estimated_arrival")
    per_run = (
        flights.where(F.col("identification_id").isNotNull())
        .groupBy("identification_id", "created_at_ts")
        .agg(F.max(reported).alias("eta_s"))
    )
    w = Window.partitionBy("identification_id").orderBy("created_at_ts")
    history = per_run.select(
        "identification_id",
        "created_at_ts",
        F.last("eta_s", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("history_eta_s"),
    )

    rows = flights.where(F.col("status_live")).select(
        "identification_id",
        "created_at_ts",
        "airline_code_icao",
        "trail",
        parse_coordinate("airport_destination_position_latitude").alias("d_lat"),
        parse_coordinate("airport_destination_position_longitude").alias("d_lon"),
        reported.alias("reported_eta_s"),
    )
    rows = rows.withColumn("pts", usable_trail(F.col("trail")))
    last = F.element_at("pts", -1)
    speeds = F.filter(
        F.transform("trail", lambda p: p.getField("spd")), lambda v: v.isNotNull() & (v >= min_speed_kt)
    )
    mean_kt = F.aggregate(speeds, F.lit(0.0), lambda a, v: a + v) / F.size(speeds)
    rows = rows.select(
        "identification_id",
        "created_at_ts",
        "airline_code_icao",
        "reported_eta_s",
        F.when(F.size("pts") > 0, last.getField("t")).alias("fix_s"),
        F.when(
            F.size("pts") > 0, arc_km(last.getField("lat"), last.getField("lng"), F.col("d_lat"), F.col("d_lon"))
        ).alias("remaining_km"),
        F.when(F.size(speeds) > 0, mean_kt * KNOT_KMH).alias("speed_kmh"),
    )
    trail_eta = F.col("fix_s") + F.col("remaining_km") / F.col("speed_kmh") * 3600.0
    joined = rows.join(history, ["identification_id", "created_at_ts"], "left")
    eta = F.coalesce(F.col("history_eta_s").cast("double"), trail_eta)
    method = F.when(F.col("history_eta_s").isNotNull(), F.lit("history")).when(trail_eta.isNotNull(), F.lit("trail"))
    return joined.select(
        "identification_id",
        "created_at_ts",
        "airline_code_icao",
        "remaining_km",
        "speed_kmh",
        method.alias("method"),
        F.timestamp_seconds(eta.cast("bigint")).alias("predicted_arrival_ts"),
        F.timestamp_seconds(trail_eta.cast("bigint")).alias("trail_arrival_ts"),
        F.timestamp_seconds("reported_eta_s").alias("reported_arrival_ts"),
        ((eta - F.col("reported_eta_s")) / 60.0).alias("minutes_from_reported"),
    )


def eta_error_by_airline(predictions: DataFrame) -> DataFrame:
    """Per airline and method: how far predicted arrivals fall from the reported ones.

    Over rows with both a prediction and a reported estimate: rows, mean absolute
    error in minutes, and the exact median and 90th percentile of the absolute
    error (nearest rank, computed without sorting an airline in one task).
    """
    errs = predictions.where(F.col("minutes_from_reported").isNotNull()).select(
        "airline_code_icao", "method", F.abs("minutes_from_reported").alias("err")
    )
    keys = ["airline_code_icao", "method"]
    totals = errs.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.avg("err").alias("mean_abs_min"))
    q = quantile_columns(nearest_rank_quantiles(errs, keys, "err", [0.5, 0.9]), keys, {0.5: "p50_abs_min", 0.9: "p90_abs_min"})
    return join_null_safe(totals, q.drop("n"), keys, "left").select(
        *keys, "rows", "mean_abs_min", "p50_abs_min", "p90_abs_min"
    )
