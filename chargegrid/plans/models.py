"""Predictive models on the current tables: status and motive-power
imputation, service-area clustering and a registration forecast.

Each imputation holds out a fixed, hash- or digit-defined part of the
labelled rows, trains on the rest, and reports its held-out accuracy next to
the accuracy of always predicting the most frequent training label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.config import Assumptions, SupplyOptions
from chargegrid.operators.learn import hashed_features, probabilities
from chargegrid.operators.materialize import materialize
from chargegrid.operators.timeseries import month_sequence, running_sum
from chargegrid.plans.vehicles import EV_POWERS


@dataclass
class Imputation:
    predictions: DataFrame
    accuracy: DataFrame  # one row, see ``_accuracy``


def _accuracy(train: DataFrame, scored: DataFrame, truth: str, predicted: str, majority_name: str) -> DataFrame:
    """One row: how often held-out rows are predicted right, beside always
    guessing the most frequent training value (ties: the lowest text)."""
    top = train.groupBy(truth).count().orderBy(F.desc("count"), truth).first()
    majority = F.lit(top[0] if top else None).cast("string")
    known = train.agg(F.count(F.lit(1)).alias("training_count")).scalar()
    right = scored.agg(
        F.count(F.lit(1)).alias("held_out_count"),
        F.count_if(F.col(truth) == majority).alias("common"),
        F.count_if(F.col(truth) == F.col(predicted)).alias("correct"),
    )
    some = (known > 0) & (F.col("held_out_count") > 0)
    return right.select(
        known.alias("training_count"),
        "held_out_count",
        majority.alias(majority_name),
        F.when(some, F.col("common") / F.col("held_out_count")).alias("majority_accuracy"),
        F.when(some, F.col("correct")).alias("correct_count"),
        F.when(some, F.col("correct") / F.col("held_out_count")).alias("accuracy"),
    )


# Candidate regularisation strengths, weakest first.
STATUS_REGULARISATION = [0.01, 0.1, 1.0]

STATUS_FEATURES = [
    "current_type",
    "power_kw",
    "connector_type",
    "connector_count",
    "operator_key",
    "opening_year",
    "region",
]


def connector_status_imputation(groups: DataFrame, stations: DataFrame, assignments: DataFrame) -> Imputation:
    """Probability that a connector group with Unknown status is operative.

    Trained with logistic regression on hashed features of the groups with
    a known status (OPERATIVE / INOPERATIVE), except the held-out groups
    whose config-id MD5 starts with 0-3.
    """
    region = assignments.groupBy("station_id").agg(
        F.min(F.coalesce("tla_name_key", F.lit("UNMATCHED"))).alias("region")
    )
    st = stations.select(
        "station_id", F.upper(F.trim("station_operator")).alias("operator_key")
    )
    rows = (
        groups.join(st, "station_id", "left")
        .join(region, "station_id", "left")
        .withColumn("opening_year", F.year("first_operational_month"))
    )
    digit = F.substring(F.md5("connector_config_id"), 1, 1)
    rows = hashed_features(rows, STATUS_FEATURES).select(
        "connector_config_id",
        "station_id",
        "connector_status",
        F.when(F.col("connector_status") == "OPERATIVE", 1.0).when(F.col("connector_status") == "INOPERATIVE", 0.0).alias("label"),
        digit.isin("0", "1", "2", "3").alias("held"),
        digit.isin("4", "5", "6", "7").alias("validation"),
        "features",
    )
    rows = materialize(rows)
    labelled = rows.where(F.col("label").isNotNull())
    train, holdout = labelled.where(~F.col("held")), labelled.where("held")

    if train.isEmpty():  # nothing to learn from: no predictions
        none = rows.limit(0).selectExpr("connector_config_id", "station_id", "connector_status predicted_status", "label probability_operative")
        unscored = holdout.withColumn("guess", F.lit(None).cast("string"))
        return Imputation(none, _accuracy(train, unscored, "connector_status", "guess", "majority_status"))

    def fit(known: DataFrame, strength: float):
        return LogisticRegression(maxIter=20, tol=1e-4, regParam=strength).fit(known)

    # Choose the regularisation on a validation part of the training groups;
    # ties go to the stronger setting, which falls back towards the class
    # prior when the features carry no signal.  Without groups for the choice
    # the strongest is taken.
    best_reg, best_acc = STATUS_REGULARISATION[-1], -1.0
    chosen_on = train.where(~F.col("validation"))
    for reg in [] if chosen_on.isEmpty() else STATUS_REGULARISATION:
        m = fit(chosen_on, reg)
        acc = m.transform(train.where("validation")).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
        if acc is not None and acc >= best_acc:
            best_reg, best_acc = reg, acc
    model = fit(train, best_reg)
    guess = F.when(F.col("prediction") == 1.0, "OPERATIVE").otherwise("INOPERATIVE")
    scored_holdout = model.transform(holdout).withColumn("guess", guess)
    accuracy = _accuracy(train, scored_holdout, "connector_status", "guess", "majority_status")
    unknown = rows.where(F.col("connector_status") == "UNKNOWN")
    scored = probabilities(model.transform(unknown))
    p = F.col("p")[1]
    preds = scored.select(
        "connector_config_id",
        "station_id",
        F.when(p >= 0.5, F.lit("OPERATIVE")).otherwise(F.lit("INOPERATIVE")).alias("predicted_status"),
        p.alias("probability_operative"),
    )
    return Imputation(preds, accuracy)


POWER_FEATURES = ["vehicle_make", "vehicle_model", "vehicle_type", "vehicle_usage", "registration_year"]


def motive_power_imputation(vehicles: DataFrame) -> Imputation:
    """Most likely motive power of current vehicles whose power is missing.

    Multinomial naive Bayes on hashed make, model, type, use and year,
    trained on vehicles with a known power except those whose id ends in 0.
    """
    rows = vehicles.withColumn("registration_year", F.year("first_registration_month_date"))
    rows = materialize(hashed_features(rows, POWER_FEATURES, 1 << 16).select("vehicle_id", "motive_power", "features"))
    labelled = rows.where(F.col("motive_power").isNotNull())
    held = F.pmod(F.col("vehicle_id"), F.lit(10)) == 0
    train, holdout = labelled.where(~held), labelled.where(held)
    if train.isEmpty():  # nothing to learn from: no predictions
        none = rows.limit(0).selectExpr("vehicle_id", "motive_power predicted_motive_power", "double(null) confidence")
        unscored = holdout.withColumn("guess", F.lit(None).cast("string"))
        return Imputation(none, _accuracy(train, unscored, "motive_power", "guess", "majority_power"))
    # The kinds of power are the classes of the model, a short list.
    indexer = StringIndexer(inputCol="motive_power", outputCol="label", stringOrderType="frequencyDesc").fit(train)
    model = NaiveBayes(modelType="multinomial", smoothing=0.1).fit(indexer.transform(train))
    labels = indexer.labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_motive_power", labels=labels)
    scored_holdout = back.transform(model.transform(holdout))
    accuracy = _accuracy(train, scored_holdout, "motive_power", "predicted_motive_power", "majority_power")
    missing = rows.where(F.col("motive_power").isNull())
    scored = probabilities(back.transform(model.transform(missing)))
    preds = scored.select(
        "vehicle_id",
        "predicted_motive_power",
        F.array_max("p").alias("confidence"),
    )
    return Imputation(preds, accuracy)


def station_clusters_kmeans(stations: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Current stations partitioned into ``k`` service areas by k-means on
    longitude / latitude (MLlib, k-means|| initialisation); no rows without a
    located station."""
    pts = stations.where(F.col("point_lon").isNotNull() & F.col("point_lat").isNotNull()).select(
        "station_id",
        F.col("point_lon").cast("double").alias("lon"),
        F.col("point_lat").cast("double").alias("lat"),
    )
    if pts.isEmpty():
        return pts.selectExpr("station_id", "int(null) cluster_id", "lon centroid_lon", "lat centroid_lat")
    asm = VectorAssembler(inputCols=["lon", "lat"], outputCol="features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id").fit(asm.transform(pts))
    centers = model.clusterCenters()
    out = model.transform(asm.transform(pts))
    lon_c = F.element_at(F.array(*[F.lit(float(c[0])) for c in centers]), F.col("cluster_id") + 1)
    lat_c = F.element_at(F.array(*[F.lit(float(c[1])) for c in centers]), F.col("cluster_id") + 1)
    return out.select(
        "station_id",
        F.col("cluster_id").cast("int").alias("cluster_id"),
        lon_c.alias("centroid_lon"),
        lat_c.alias("centroid_lat"),
    )


def ev_registration_forecast(vehicles: DataFrame, horizon: int = 12) -> DataFrame:
    """New EV registrations per region for the ``horizon`` months after the
    last registration month, from a least-squares trend over all months since
    the first one (months without registrations count 0).

    The fit uses only per-region sums (sum y, sum t*y), so it is one grouped
    aggregate however many vehicles a region holds.
    """
    evs = vehicles.where(
        F.col("motive_power").isin(EV_POWERS)
        & F.col("district_name").isNotNull()
        & F.col("first_registration_month_date").isNotNull()
    ).select(F.col("district_name").alias("tla_name"), F.col("first_registration_month_date").alias("m"))
    monthly = materialize(evs.groupBy("tla_name", "m").agg(F.count(F.lit(1)).cast("double").alias("y")))
    first, last = monthly.agg(F.min("m")).scalar(), monthly.agg(F.max("m")).scalar()
    # Months are numbered 0 .. n - 1; their sums are known in closed form.
    n = F.months_between(last, first) + 1
    t = F.months_between("m", first)
    sums = monthly.groupBy("tla_name").agg(F.sum("y").alias("sy"), F.sum(t * F.col("y")).alias("sty"))
    mean = (n - 1) / 2
    spread = n * (n * n - 1) / 12
    slope = F.coalesce(F.try_divide(F.col("sty") - mean * F.col("sy"), spread), F.lit(0.0))
    fitted = sums.select("tla_name", slope.alias("b"), (F.col("sy") / n).alias("y"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return fitted.select(
        "tla_name",
        F.add_months(last, F.col("h")).alias("month_date"),
        F.greatest(F.lit(0.0), F.col("y") + F.col("b") * (F.col("h") + n - 1 - mean)).alias("forecast_new_evs"),
    )


def charging_shortfall_forecast(evs: DataFrame, chargers: DataFrame, assignments: DataFrame, regions: DataFrame, horizon: int = 12) -> DataFrame:
    """How far charging demand will exceed the output of today's chargers in
    each region and each of the ``horizon`` months after the last registration.

    The fleet grows by the forecast registrations and keeps its present mix of
    types.  ``evs`` are current electric vehicles, ``chargers`` and
    ``assignments`` current stations; ``regions`` has the official ``tla_name``.
    """
    a = Assumptions()
    per_bev = float(
        a.bev_battery_capacity_kwh * a.monthly_distance_km / a.range_per_charge_km / a.charging_efficiency * a.public_charging_share
    )
    known = evs.where("district_name is not null and first_registration_month_date is not null")
    last = known.agg(F.max("first_registration_month_date")).scalar()
    bev = F.count_if(F.col("motive_power") == EV_POWERS[0])
    fleet = known.groupBy(F.col("district_name").alias("tla_name")).agg(
        F.count(F.lit(1)).alias("evs"), ((bev + (F.count(F.lit(1)) - bev) * float(a.phev_capacity_factor)) * per_bev).alias("kwh")
    )
    growth = ev_registration_forecast(known, horizon).withColumn("new_evs", running_sum("forecast_new_evs", "tla_name", "month_date"))
    placed = assignments.where("tla_name_key is not null").select("station_id", F.upper(F.trim("tla_name_key")).alias("tla_name")).distinct()
    power = placed.join(chargers, "station_id").groupBy("tla_name").agg(F.sum("power_kw").alias("power_kw"))
    months = month_sequence(F.add_months(last, 1), F.add_months(last, horizon))
    found = (
        regions.select("tla_name", F.explode(months).alias("month_date"))
        .join(fleet, "tla_name", "left").join(power, "tla_name", "left")
        .join(growth.select("tla_name", "month_date", "new_evs"), ["tla_name", "month_date"], "left")
    )
    size = F.coalesce(F.col("evs") + F.col("new_evs"), F.lit(0.0))
    days = F.dayofmonth(F.last_day("month_date"))
    return found.select(
        "tla_name", "month_date", size.alias("forecast_fleet"),
        F.coalesce(size * F.col("kwh") / F.col("evs"), F.lit(0.0)).alias("demand_kwh"),
        (F.coalesce("power_kw", F.lit(0)) * SupplyOptions().hours_per_day * days).cast("bigint").alias("output_kwh"),
    ).withColumn("shortfall_kwh", F.col("demand_kwh") - F.col("output_kwh"))
