"""Jobs that train on rows before `holdout_start` and evaluate on the holdout set."""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import models
from loadbay.operators.commands import get_print_commands
from loadbay.operators.grouping import aggregate_by_key
from loadbay.sources.folders import Folder
from loadbay.sources.schemas import Table
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

DEFAULT_HOLDOUT_START = datetime(2024, 6, 24)

# Store subdirectory for saved models; each model is saved under its unique run name.
MODELS_DIR = "models"

MODEL_QUALITY = Table(
    "model_quality",
    ("run",),
    "run string, metric string, test_rows bigint, model_value double, baseline_value double",
)

# Risk scores that are equal after rounding to this precision count as ties in the ROC AUC.
RISK_DECIMAL_PLACES = 4


def carton_weight_model(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    holdout_start: datetime = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Predict each packed carton's scale weight, so that unweighed cartons can be declared.

    Saves the model and its median absolute error on the test set, with estimated_weight as the
    baseline.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    examples_df = materialize(
        models.build_weight_examples(
            warehouse.cartons, warehouse.lines, warehouse.bom, holdout_start
        )
    )
    run_name, model = _train_and_save(
        warehouse, "carton_weight", examples_df, models.fit_weights
    )
    scored_df = models.score_weights(examples_df, model)
    metrics_df = aggregate_by_key(
        scored_df.where("data_split = 'test' AND estimate IS NOT NULL"),
        [],
        "count(*) AS test_rows",
        "percentile_approx(abs(predicted_weight - actual_weight), 0.5) AS model_value",
        "percentile_approx(abs(estimate - actual_weight), 0.5) AS baseline_value",
    )
    _record_model_quality(warehouse, run_name, "median_absolute_error", metrics_df)
    return scored_df.select("lpn_id", "data_split", "actual_weight", "predicted_weight")


def asn_mismatch_risk_model(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    holdout_start: datetime = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Estimate each closed shipment's probability of failing verification, to prioritize recounts.

    Saves the model and its ROC AUC on the test set.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    examples_df = materialize(
        models.build_risk_examples(
            warehouse.shipments,
            warehouse.history,
            warehouse.cartons,
            warehouse.lines,
            holdout_start,
        )
    )
    run_name, model = _train_and_save(
        warehouse, "mismatch_risk", examples_df, models.fit_risk
    )
    scored_df = models.score_risk(examples_df, model)
    _record_model_quality(
        warehouse,
        run_name,
        "area_under_roc",
        _compute_roc_auc(scored_df.where("data_split = 'test'")),
    )
    return scored_df.select("tc_shipment_id", "data_split", "mismatch", "risk")


def print_volume_forecast(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    holdout_start: datetime = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Forecast hourly label volume per printer for the week from `holdout_start`, to plan staffing.

    Records the sum of squared errors, with each printer's mean per hour of day as the baseline.
    """
    warehouse = Warehouse(spark, export_dir, store_dir)
    hourly_counts_df = materialize(
        models.count_hourly_prints(get_print_commands(warehouse.feed))
    )
    forecast_df = models.forecast_week(hourly_counts_df, holdout_start)
    metrics_df = aggregate_by_key(
        forecast_df,
        [],
        "count(*) AS test_rows",
        "sum(pow(predicted_prints - actual_prints, 2)) AS model_value",
        "sum(pow(baseline_prints - actual_prints, 2)) AS baseline_value",
    )
    _record_model_quality(
        warehouse,
        _get_models_folder(warehouse).new_name("print_volume"),
        "squared_error",
        metrics_df,
    )
    return forecast_df.drop("baseline_prints")


def _get_models_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.store_dir}/{MODELS_DIR}")


def _train_and_save(
    warehouse: Warehouse,
    model_name: str,
    examples_df: DataFrame,
    fit: Callable[[DataFrame], Model],
) -> tuple[str, Model | None]:
    """Train and save a model; return the run name and reloaded model (None if no training data)."""
    folder = _get_models_folder(warehouse)
    run_name = folder.new_name(model_name)
    train_df = examples_df.where("data_split = 'train'")
    if train_df.isEmpty():
        return run_name, None
    model = fit(train_df)
    model.save(folder / run_name)
    return run_name, type(model).load(folder / run_name)


def _compute_roc_auc(test_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC from a histogram of risk scores with at most 10,001 bins."""
    histogram_df = aggregate_by_key(
        test_df.selectExpr(
            "data_split", f"round(risk, {RISK_DECIMAL_PLACES}) AS level", "mismatch"
        ),
        ["data_split", "level"],
        "double(count_if(mismatch = 1)) AS bad",
        "double(count_if(mismatch = 0)) AS good",
    )
    negatives_below_expr = "sum(good) OVER (PARTITION BY data_split ORDER BY level) - good / 2 AS outranked"
    return aggregate_by_key(
        histogram_df.selectExpr("*", negatives_below_expr),
        [],
        "coalesce(sum(bad + good), 0) AS test_rows",
        "try_divide(sum(bad * outranked), sum(bad) * sum(good)) AS model_value",
        "0.5 AS baseline_value",
    )


def _record_model_quality(
    warehouse: Warehouse, run_name: str, metric: str, metrics_df: DataFrame
) -> None:
    run_metrics_df = metrics_df.selectExpr(
        "*", f"'{run_name}' AS run", f"'{metric}' AS metric"
    )
    warehouse.stored(MODEL_QUALITY).append(run_metrics_df)
