"""Model jobs: training rows, encodings, fits, summaries and scenario predictions.

Every job scores the stored tables once into a table under the shared
checkpoint folder and trains from that table, so the several passes a fit
makes never recompute the scoring plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillcast.operators import models as md
from skillcast.operators import scoring as sc
from skillcast.plans.verification import read_back, scored_pairs, write_table
from skillcast.session import dataset_path
from skillcast.sources.tables import read_table


def stored_scored(spark: SparkSession, tables_dir: str, job: str = "models") -> DataFrame:
    """Score the stored tables into a table and return a scan of it.

    With two horizons, a task writes two files at most, so pairs are written
    where they were matched and aren't exchanged once more.
    """
    path = dataset_path(spark, tables_dir, "tables", f"scored_for_{job}")
    write_table(scored_pairs(spark, tables_dir), path, ["horizon"])
    return read_back(spark, path, list(sc.SCORED_COLUMNS))


def rain_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the short-horizon rain model trains on."""
    return md.rain_training_rows(scored_pairs(spark, tables_dir))


def rain_feature_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain training rows with their model input vectors."""
    rows = md.rain_training_rows(stored_scored(spark, tables_dir, "rain_feature_encoding"))
    formula = md.FORMULAS["rain_model_fit"]
    levels = md.category_levels(rows, [c for c in formula.inputs if c in formula.categorical])
    out = md.encode_features(rows, formula, levels)
    return out.select(
        "band", "rain_mm", "fc_temp_min", "fc_temp_max", "fc_rain_prob", "fc_rain_class", "fc_wind_class", "features"
    )


def _coefficients(spark: SparkSession, fitted: md.FittedFormula) -> DataFrame:
    return md.coefficient_table(spark, fitted)


def model_path(spark: SparkSession, tables_dir: str, job: str, name: str, *parts: str) -> str:
    """Where a job stores one fitted model; each job has its own folder."""
    return "/".join([dataset_path(spark, tables_dir, "models", job, name), *parts])


def fit_and_store(spark: SparkSession, tables_dir: str, name: str, scored: DataFrame, job: str | None = None) -> md.FittedFormula:
    """Fit a formula and store its pipeline, coefficients and summary together."""
    fitted = md.fit_formula(name, scored)
    base = model_path(spark, tables_dir, job or name, name)
    md.save_fitted(fitted, f"{base}/pipeline")
    _coefficients(spark, fitted).write.mode("overwrite").parquet(f"{base}/coefficients")
    md.summary_table(spark, [fitted]).write.mode("overwrite").parquet(f"{base}/summary")
    return fitted


def check_reload(spark: SparkSession, tables_dir: str, fitted: md.FittedFormula, scored: DataFrame, job: str | None = None) -> None:
    """Reload the stored pipeline and make sure it predicts exactly as the fitted one.

    Both models score the training rows in one pass; any difference fails the job.
    """
    path = model_path(spark, tables_dir, job or fitted.name, fitted.name, "pipeline")
    rows = fitted.formula.rows(scored) if fitted.formula.rows else scored
    first = md.predictions(fitted.model, rows, "before")
    both = md.predictions(md.load_model(path), first, "after")
    differing = both.where(~F.col("before").eqNullSafe(F.col("after"))).count()
    if differing:
        raise RuntimeError(f"reloaded {fitted.name} differs on {differing} rows")


def _fit_job(name: str, verify_reload: bool = False):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        scored = stored_scored(spark, tables_dir, name)
        fitted = fit_and_store(spark, tables_dir, name, scored)
        if verify_reload:
            check_reload(spark, tables_dir, fitted, scored)
        return spark.read.parquet(model_path(spark, tables_dir, name, name, "coefficients")).select(*md.TERM_COLUMNS)

    job.__name__ = name
    job.__doc__ = f"Fit and store the '{name}' linear model; return its coefficients."
    return job


rain_model_fit = _fit_job("rain_model_fit", verify_reload=True)
lm_rain_on_observed_temp = _fit_job("lm_rain_on_observed_temp")
lm_grade_on_observed_temp = _fit_job("lm_grade_on_observed_temp")
lm_rain_on_forecast = _fit_job("lm_rain_on_forecast")
lm_grade_on_forecast = _fit_job("lm_grade_on_forecast")
lm_probability = _fit_job("lm_probability")
lm_rain_no_intensity = _fit_job("lm_rain_no_intensity")
lm_rain_extended = _fit_job("lm_rain_extended")


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the summarised models, store each summary with its model, return them all."""
    scored = stored_scored(spark, tables_dir, "model_summary")
    for name in md.SUMMARISED_MODELS:
        fit_and_store(spark, tables_dir, name, scored, job="model_summary")
    paths = [model_path(spark, tables_dir, "model_summary", n, "summary") for n in md.SUMMARISED_MODELS]
    return spark.read.parquet(*paths).select(*md.SUMMARY_COLUMNS)


def _scenario_levels(scored: DataFrame) -> dict[str, list]:
    rows = md.rain_training_rows(scored)
    return md.category_levels(rows, [c for _, c in md.SCENARIO_CATEGORIES])


def scenario_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if scenarios translated to forecast levels of the training rows."""
    levels = _scenario_levels(scored_pairs(spark, tables_dir))
    return md.scenario_encoding(read_table(spark, tables_dir, "scenarios"), levels)


def rain_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the rain model, reload it, and estimate rain for every scenario."""
    scored = stored_scored(spark, tables_dir, "rain_estimate")
    fit_and_store(spark, tables_dir, "rain_model_fit", scored, job="rain_estimate")
    model = md.load_model(model_path(spark, tables_dir, "rain_estimate", "rain_model_fit", "pipeline"))
    encoded = md.scenario_encoding(read_table(spark, tables_dir, "scenarios"), _scenario_levels(scored))
    return md.rain_estimates(model, encoded)


def formula_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score scenarios with the forecast-based rain and rain-grade models."""
    scored = stored_scored(spark, tables_dir, "formula_predict")
    rain = md.fit_formula("lm_rain_on_forecast", scored)
    grade = md.fit_formula("lm_grade_on_forecast", scored)
    levels = md.category_levels(md.forecast_model_rows(scored), ["fc_rain_prob"])["fc_rain_prob"]
    scen = read_table(spark, tables_dir, "scenarios").select(
        "scenario_id",
        F.col("temp_min").alias("fc_temp_min"),
        F.col("temp_max").alias("fc_temp_max"),
        md.pick_level(F.col("prob_choice"), levels).alias("fc_rain_prob"),
    )
    with_rain = md.predictions(rain.model, scen, "predicted_rain")
    both = md.predictions(grade.model, with_rain, "predicted_grade_raw")
    return both.select(
        "scenario_id",
        "fc_rain_prob",
        "predicted_rain",
        F.bround("predicted_grade_raw", 0).cast("int").alias("predicted_grade"),
    )


def rain_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the rain model on months it hasn't seen, beside those of predicting the mean."""
    rows = md.rain_training_rows(scored_pairs(spark, tables_dir), "day").withColumn("month", F.trunc("day", "month"))
    return md.backtest_by_month("rain_model_fit", rows)


def rain_input_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each forecast input adds to the rain model, on days held out from its fit."""
    return md.input_value("rain_model_fit", md.rain_training_rows(scored_pairs(spark, tables_dir), "day"))


def locality_rain_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the rain model of each locality by itself, naming terms that its rows can't determine.

    The stored table is sorted by locality, so looking one up reads little of it.
    """
    training = dataset_path(spark, tables_dir, "tables", "rain_training_by_locality")
    rows = md.rain_training_rows(scored_pairs(spark, tables_dir), "locality")
    write_table(rows, training)
    fitted = md.models_by("locality", "rain_model_fit", spark.read.schema(rows.schema).parquet(training))
    path = dataset_path(spark, tables_dir, "models", "rain_by_locality")
    write_table(fitted.repartitionByRange("locality").sortWithinPartitions("locality"), path)
    return read_back(spark, path, fitted.columns)
