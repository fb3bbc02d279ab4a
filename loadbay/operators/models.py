"""Feature engineering, training and scoring for the weight, risk and volume models.

Rows from `holdout_start` onward are held out for testing; their labels never leak into training.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay import codes
from loadbay.functions.times import timestamp_literal
from loadbay.operators.cartons import OUTBOUND, aggregate_carton_contents
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.shipments import CARRIER, SHIPMENT

# Number of weight model fits; each one downweights the outliers of the previous fit.
WEIGHT_FIT_ITERATIONS = 2

# Expected measurement noise: a fraction of the carton's weight, plus a floor in pounds.
RELATIVE_NOISE_SCALE = 0.05
MIN_NOISE_SCALE = 0.1

# The risk model uses feature hashing, so it needs no carrier vocabulary.
NUM_RISK_FEATURES = 1024

# Print count at which a printer's hourly profile has the same weight as the global profile.
MIN_PRINTS_FOR_PRINTER_PROFILE = 1000

BASELINE_DAYS = 23
HOURS_PER_WEEK = 168


def build_weight_examples(
    cartons: DataFrame, lines: DataFrame, bom: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Return the split, measured weight, features and baseline for each packed outbound carton."""
    feature_exprs = (
        "content",
        "IF(unweighed_lines > 0, coalesce(estimate - content, 0), 0)",
        "IF(estimate IS NULL, unweighed_lines, 0)",
        *(
            f"int(misc_instr_code_5 <=> '{site}')"
            for site in codes.SITES_WITH_CUSTOM_RULES
        ),
    )
    return (
        cartons.where(OUTBOUND)
        .join(aggregate_carton_contents(lines, bom), "lpn_id")
        .selectExpr(
            "lpn_id",
            "IF(weight > 0, weight, NULL) AS actual_weight",
            _data_split_sql(
                "actual_weight", "unweighed", "last_updated_dttm", holdout_start
            ),
            "double(estimated_weight) AS estimate",
            "coalesce(double(ounces), 0) / 16 AS content",
            "IF(unweighed_lines > 0, greatest(estimate, content), content) AS prediction",
            f"array({', '.join(feature_exprs)}) AS inputs",
        )
    )


def fit_weights(train: DataFrame) -> LinearRegressionModel:
    """Fit content weight plus a per-site tare using iteratively reweighted least squares.

    Reweighting limits the effect of outliers. Each fit solves the normal equations in one pass.
    """
    noise_scale = f"{MIN_NOISE_SCALE} + {RELATIVE_NOISE_SCALE} * abs(prediction)"
    sample_weight = F.expr(f"1 / (pow({noise_scale}, 2) + pow(label - prediction, 2))")
    regression = LinearRegression(weightCol="trust", solver="normal", regParam=1e-6)
    df = train.withColumns(
        {
            "features": array_to_vector(F.col("inputs")),
            "label": F.expr("double(actual_weight)"),
        }
    )
    for _ in range(WEIGHT_FIT_ITERATIONS):
        model = regression.fit(
            df.select("features", "label", sample_weight.alias("trust"))
        )
        df = model.transform(df.drop("prediction"))
    return model


def score_weights(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add `predicted_weight` in pounds, falling back to the baseline if there is no model."""
    if model is not None:
        features_df = examples.withColumn("features", array_to_vector(F.col("inputs")))
        examples = model.transform(features_df.drop("prediction"))
    return examples.selectExpr(
        "*", "round(greatest(prediction, 0), 4) AS predicted_weight"
    )


def build_risk_examples(
    shipments: DataFrame,
    history: DataFrame,
    cartons: DataFrame,
    lines: DataFrame,
    holdout_start: datetime,
) -> DataFrame:
    """Return each closed shipment's split, mismatch label, and carrier, size and site features."""
    site_features = {f"share_{site}": site for site in codes.SITES_WITH_CUSTOM_RULES}
    load_features = aggregate_by_key(
        cartons.join(lines.groupBy("lpn_id").count(), "lpn_id", "left"),
        [SHIPMENT],
        "ln(1 + count(*)) AS log_cartons",
        "ln(1 + coalesce(sum(count), 0) / count(*)) AS log_lines_per_carton",
        *(
            f"count_if(misc_instr_code_5 = '{site}') / count(*) AS {name}"
            for name, site in site_features.items()
        ),
    )
    labels = history.selectExpr(
        SHIPMENT,
        f"""CASE shipment_status WHEN {codes.ORDER_MISMATCH} THEN 1
                                 WHEN {codes.VERIFIED} THEN 0 END AS mismatch""",
    )
    return (
        shipments.where(f"shipment_status = {codes.CLOSED}")
        .join(labels, SHIPMENT, "left")
        .join(load_features, SHIPMENT, "left")
        .selectExpr(
            SHIPMENT,
            _data_split_sql("mismatch", "open", "created_dttm", holdout_start),
            "mismatch",
            f"upper(trim({CARRIER})) AS carrier",
            *(f"coalesce({name}, 0) AS {name}" for name in load_features.columns[1:]),
        )
    )


def fit_risk(train: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression, with L2 regularization to keep rare carriers near the average."""
    regression = LogisticRegression(
        labelCol="mismatch", regParam=1e-3, standardization=False, maxIter=50, tol=1e-4
    )
    return regression.fit(_with_risk_features(train))


def score_risk(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add `risk`, the probability of a mismatch, defaulting to 0.5 if there is no model."""
    if model is None:
        return examples.withColumn("risk", F.lit(0.5))
    # A model trained without mismatches has only one class, so compute risk as 1 - P(class 0).
    risk = F.round(1 - vector_to_array(F.col("probability"))[0], 6)
    return model.transform(_with_risk_features(examples)).select(
        *examples.columns, risk.alias("risk")
    )


def count_hourly_prints(prints: DataFrame) -> DataFrame:
    """Count print commands per printer, day and hour of day."""
    print_hours = prints.where("command_time IS NOT NULL").selectExpr(
        "printer", "CAST(command_time AS DATE) AS day", "hour(command_time) AS hour"
    )
    return aggregate_by_key(print_hours, print_hours.columns, "count(*) AS prints")


def forecast_week(hourly_counts: DataFrame, holdout_start: datetime) -> DataFrame:
    """Forecast each printer's volume for the 168 hours starting on the day of `holdout_start`.

    Each forecast is the weekday's median volume, times the printer's share of all prints, times
    the hour-of-day share. For low-volume printers, that share is smoothed toward the global one.
    `baseline_prints` is the printer's mean for that hour of day over the last 23 days.
    """
    first_day = f"DATE '{holdout_start:%Y-%m-%d}'"
    train = hourly_counts.where(f"day < {first_day}")
    daily_totals = aggregate_by_key(train, ["day"], "sum(prints) AS prints")
    median_rows = (
        daily_totals.groupBy(F.expr("weekday(day)")).agg(F.median("prints")).collect()
    )
    prints_by_hour = dict(train.groupBy("hour").sum("prints").collect())
    total = sum(prints_by_hour.values()) or 1
    medians = dict(median_rows)
    default_volume = sum(medians.values()) / max(len(medians), 1)
    day_volume = F.lit(
        [float(medians.get(weekday, default_volume)) for weekday in range(7)]
    )
    global_share = F.lit([prints_by_hour.get(hour, 0) / total for hour in range(24)])

    recent_sum = (
        f"sum(IF(day >= date_sub({first_day}, {BASELINE_DAYS}), prints, 0)) AS recent"
    )
    profiles = aggregate_by_key(
        aggregate_by_key(
            train, ["printer", "hour"], "sum(prints) AS prints", recent_sum
        ),
        ["printer"],
        "sum(prints) AS own_total",
        "map_from_entries(collect_list(struct(hour, struct(prints, recent)))) AS own_hours",
    )
    grid = profiles.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS n"
    ).selectExpr(
        "printer",
        "own_total",
        f"date_add({first_day}, int(n div 24)) AS day",
        "n % 24 AS hour",
        "coalesce(try_element_at(own_hours, hour).prints, 0) AS own_prints",
        "coalesce(try_element_at(own_hours, hour).recent, 0) AS recent_prints",
    )
    hour_share = (
        F.col("own_prints")
        + MIN_PRINTS_FOR_PRINTER_PROFILE * global_share[F.col("hour")]
    ) / (F.col("own_total") + MIN_PRINTS_FOR_PRINTER_PROFILE)
    predicted = (
        day_volume[F.expr("weekday(day)")] * F.col("own_total") / total * hour_share
    )
    return (
        grid.join(hourly_counts, ["printer", "day", "hour"], "left")
        .withColumn("predicted_prints", predicted)
        .selectExpr(
            "printer",
            "CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour) AS hour_start",
            "coalesce(prints, 0) AS actual_prints",
            "predicted_prints",
            f"recent_prints / {BASELINE_DAYS} AS baseline_prints",
        )
    )


def _data_split_sql(
    label_col: str, unlabelled_split: str, time_col: str, holdout_start: datetime
) -> str:
    return f"""CASE WHEN {label_col} IS NULL THEN '{unlabelled_split}'
                    WHEN {time_col} >= {timestamp_literal(holdout_start)} THEN 'test'
                    ELSE 'train' END AS data_split"""


def _with_risk_features(examples: DataFrame) -> DataFrame:
    input_cols = [
        c for c in examples.columns if c not in (SHIPMENT, "data_split", "mismatch")
    ]
    hasher = FeatureHasher(
        numFeatures=NUM_RISK_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(examples)
