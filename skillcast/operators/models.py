"""Linear rainfall models on scored pairs, fitted with MLlib.

A model is a formula: a response, numeric inputs and categorical inputs.
Categorical levels are the values present in the training rows, ordered
numerically for codes and by code point for text; the lowest level is the
baseline and gets no indicator.  The encoding is a ``SQLTransformer`` with the
levels written into its statement, followed by a ``VectorAssembler`` and an
ordinary least-squares ``LinearRegression`` (normal equations, which MLlib
accumulates as a distributed aggregate), all in one saveable ``Pipeline``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillcast.functions.scales import rain_estimate
from skillcast.operators import least_squares as ls
from skillcast.session import cut_lineage

UNAVAILABLE = -1
TERM_COLUMNS = ("term", "estimate")
SUMMARY_COLUMNS = ("model", "term", "estimate", "std_error", "t_value", "p_value", "r_squared", "adj_r_squared", "rows")


def _complete(df: DataFrame, columns) -> DataFrame:
    """Rows with no NULL (and, for doubles, no NaN) in ``columns``."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def _available(df: DataFrame, columns) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) != UNAVAILABLE)
    return df.where(cond)


def horizon_rows(scored: DataFrame, horizon: str) -> DataFrame:
    return scored.where(F.col("horizon") == horizon)


RAIN_TRAINING_COLUMNS = (
    "band", "rain_mm", "fc_temp_min", "fc_temp_max", "fc_rain_prob", "fc_rain_class", "fc_wind_class", "fc_wind_sector"
)


def rain_training_rows(scored: DataFrame, *further: str) -> DataFrame:
    """Short-horizon pairs with complete inputs and available rain codes (wind -1 stays).

    ``further`` names columns to keep beside the model's own.
    """
    rows = horizon_rows(scored, "short").select(*further, *RAIN_TRAINING_COLUMNS)
    return _available(_complete(rows, RAIN_TRAINING_COLUMNS), ("fc_rain_prob", "fc_rain_class"))


FORECAST_INPUTS = ("fc_temp_min", "fc_temp_max", "fc_rain_prob", "fc_rain_class", "rain_mm", "grade_rain")


def forecast_model_rows(scored: DataFrame) -> DataFrame:
    """Short-horizon rows for the forecast-based models."""
    rows = _complete(horizon_rows(scored, "short"), FORECAST_INPUTS)
    return _available(rows, ("fc_rain_prob", "fc_rain_class"))


def observed_temp_rows(response: str) -> Callable[[DataFrame], DataFrame]:
    def rows(scored: DataFrame) -> DataFrame:
        return _complete(horizon_rows(scored, "short"), (response, "temp_c", "day_temp_min", "day_temp_max"))

    return rows


def no_intensity_rows(scored: DataFrame) -> DataFrame:
    cols = ("rain_mm", "fc_temp_min", "fc_temp_max", "fc_rain_prob", "fc_wind_class")
    return _available(_complete(horizon_rows(scored, "short"), cols), ("fc_rain_prob",))


def extended_rows(scored: DataFrame) -> DataFrame:
    cols = ("rain_mm", "lead_day", "fc_temp_min", "fc_temp_max", "fc_rain_prob", "fc_rain_class", "fc_wind_class")
    return _available(_complete(horizon_rows(scored, "extended"), cols), ("fc_rain_prob", "fc_rain_class"))


@dataclass(frozen=True)
class Formula:
    """response ~ inputs; ``categorical`` inputs are one-hot encoded, the rest numeric.

    ``inputs`` fixes the order of the terms.
    """

    response: str
    inputs: tuple[str, ...]
    categorical: frozenset = field(default_factory=frozenset)
    rows: Callable[[DataFrame], DataFrame] | None = None

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(c for c in self.inputs if c not in self.categorical)


FORMULAS = {
    "rain_model_fit": Formula(
        "rain_mm",
        ("band", "fc_rain_prob", "fc_rain_class", "fc_wind_class", "fc_temp_min", "fc_temp_max"),
        frozenset({"band", "fc_rain_prob", "fc_rain_class", "fc_wind_class"}),
        rain_training_rows,
    ),
    "lm_rain_on_observed_temp": Formula(
        "rain_mm", ("temp_c", "day_temp_min", "day_temp_max"), frozenset(), observed_temp_rows("rain_mm")
    ),
    "lm_grade_on_observed_temp": Formula(
        "grade_rain", ("temp_c", "day_temp_min", "day_temp_max"), frozenset(), observed_temp_rows("grade_rain")
    ),
    "lm_rain_on_forecast": Formula(
        "rain_mm", ("fc_temp_min", "fc_temp_max", "fc_rain_prob"), frozenset(), forecast_model_rows
    ),
    "lm_grade_on_forecast": Formula(
        "grade_rain", ("fc_temp_min", "fc_temp_max", "fc_rain_prob"), frozenset({"fc_rain_prob"}), forecast_model_rows
    ),
    "lm_probability": Formula(
        "fc_rain_prob", ("fc_temp_min", "fc_temp_max", "fc_rain_class"), frozenset({"fc_rain_class"}), forecast_model_rows
    ),
    "lm_rain_no_intensity": Formula(
        "rain_mm",
        ("fc_temp_min", "fc_temp_max", "fc_rain_prob", "fc_wind_class"),
        frozenset({"fc_rain_prob", "fc_wind_class"}),
        no_intensity_rows,
    ),
    "lm_rain_extended": Formula(
        "rain_mm",
        ("lead_day", "fc_temp_min", "fc_temp_max", "fc_rain_prob", "fc_wind_class"),
        frozenset({"lead_day", "fc_rain_prob", "fc_wind_class"}),
        extended_rows,
    ),
}
SUMMARISED_MODELS = ("rain_model_fit", "lm_rain_on_forecast", "lm_grade_on_forecast", "lm_probability", "lm_rain_extended")


def category_levels(rows: DataFrame, columns) -> dict[str, list]:
    """Sorted distinct levels of each categorical column, from one small aggregate.

    The level sets are bounded by the code space of the columns; the result is
    checked before it is used to build expressions.
    """
    columns = list(columns)
    if not columns:
        return {}
    row = rows.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    return {c: list(row[c]) for c in columns}


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def indicator_names(formula: Formula, levels: dict[str, list]) -> list[tuple[str, str, object]]:
    """(feature column, source column, level) for every kept level, in term order."""
    out = []
    for c in formula.inputs:
        if c in formula.categorical:
            for i, lv in enumerate(levels[c][1:], start=1):
                out.append((f"_x_{c}_{i}", c, lv))
    return out


def term_names(formula: Formula, levels: dict[str, list]) -> list[str]:
    """Names of the fitted coefficients in feature order: categories first, then numbers."""
    return [f"{c}={lv}" for _, c, lv in indicator_names(formula, levels)] + list(formula.numeric)


def _encoder_statement(formula: Formula, levels: dict[str, list]) -> tuple[str, list[str]]:
    cols = []
    names = []
    for name, c, lv in indicator_names(formula, levels):
        cols.append(f"CASE WHEN {_ident(c)} = {_sql_literal(lv)} THEN 1.0 ELSE 0.0 END AS {name}")
        names.append(name)
    for c in formula.numeric:
        name = f"_x_{c}"
        cols.append(f"CAST({_ident(c)} AS DOUBLE) AS {name}")
        names.append(name)
    known = " AND ".join(
        f"{_ident(c)} IN ({', '.join(_sql_literal(v) for v in levels[c])})" for c in formula.inputs if c in formula.categorical
    ) or "TRUE"
    cols.append(f"({known}) AS _x_known")
    return f"SELECT *, {', '.join(cols)} FROM __THIS__", names


def encode_features(rows: DataFrame, formula: Formula, levels: dict[str, list]) -> DataFrame:
    """Rows plus ``features``: indicators of kept levels, then the numeric inputs."""
    stmt, names = _encoder_statement(formula, levels)
    encoded = SQLTransformer(statement=stmt).transform(rows)
    return encoded.withColumn("features", F.array(*[F.col(n) for n in names])).drop(*names, "_x_known")


def build_pipeline(formula: Formula, levels: dict[str, list]) -> Pipeline:
    stmt, names = _encoder_statement(formula, levels)
    return Pipeline(
        stages=[
            SQLTransformer(statement=stmt),
            VectorAssembler(inputCols=names, outputCol="_x_vector", handleInvalid="keep"),
            LinearRegression(
                featuresCol="_x_vector",
                labelCol="_x_label",
                predictionCol="_x_prediction",
                solver="normal",
                regParam=0.0,
                fitIntercept=True,
                standardization=False,
            ),
        ]
    )


@dataclass
class FittedFormula:
    name: str
    formula: Formula
    levels: dict[str, list]
    model: PipelineModel
    rows: int
    solution: ls.Solution | None = None  # where terms depend on each other, so that the model has no errors of its own

    @property
    def terms(self) -> list[str]:
        return term_names(self.formula, self.levels)

    def coefficients(self) -> list[tuple[str, float]]:
        lr = self.model.stages[-1]
        return [("intercept", float(lr.intercept))] + [
            (t, float(v)) for t, v in zip(self.terms, lr.coefficients.toArray())
        ]


def fit_formula(name: str, scored: DataFrame, formula: Formula | None = None) -> FittedFormula:
    """Fit one formula on its training rows."""
    formula = formula or FORMULAS[name]
    rows = formula.rows(scored) if formula.rows else scored
    needed = list(dict.fromkeys([formula.response, *formula.inputs]))
    # The fit makes several passes; keep the narrow training rows between them.
    data = rows.select(*needed).withColumn("_x_label", F.col(formula.response).cast("double")).persist()
    try:
        levels = category_levels(data, [c for c in formula.inputs if c in formula.categorical])
        model = build_pipeline(formula, levels).fit(data)
        n = int(model.stages[-1].summary.numInstances)
        solution = None if _has_errors(model) else _solution(formula, data)
    finally:
        data.unpersist()
    return FittedFormula(name, formula, levels, model, n, solution)


def _has_errors(model: PipelineModel) -> bool:
    try:
        return bool(model.stages[-1].summary.coefficientStandardErrors)
    except (PySparkException, Py4JJavaError):  # terms depend on each other
        return False


def _solution(formula: Formula, data: DataFrame) -> ls.Solution:
    """The fit without terms that earlier ones determine."""
    terms = formula_terms(formula, data)
    cells = ls.distinct_rows(data, terms).withColumn("all", F.lit(0))
    _, n, factor = ls.factors(cells, terms, "all").first()
    return ls.solve(ls.unpack(factor, len(terms.names) + 1), n, terms)


def coefficient_table(spark, fitted: FittedFormula) -> DataFrame:
    return spark.createDataFrame(fitted.coefficients(), "term string, estimate double")


def summary_rows(fitted: FittedFormula) -> list[tuple]:
    """Estimates with standard errors, t and p values, R-squared and row count.

    Terms that earlier ones determine have no estimate; the others are those of the fit without them.
    """
    if fitted.solution is not None:
        return _solution_rows(fitted.name, fitted.solution)
    lr = fitted.model.stages[-1]
    s = lr.summary
    columns = (
        fitted.terms + ["intercept"],
        [*lr.coefficients.toArray(), lr.intercept],
        s.coefficientStandardErrors,
        s.tValues,
        s.pValues,
    )
    return [
        (fitted.name, t, float(e), _f(a), _f(b), _f(c), float(s.r2), float(s.r2adj), int(s.numInstances))
        for t, e, a, b, c in zip(*columns)
    ]


def _solution_rows(name: str, solved: ls.Solution) -> list[tuple]:
    freedom = solved.rows - solved.kept
    r2 = 1 - solved.residual / solved.total if solved.total else None
    adjusted = 1 - (1 - r2) * (solved.rows - 1) / freedom if r2 is not None and freedom > 0 else None
    student = SparkContext._active_spark_context._jvm.org.apache.commons.math3.distribution.TDistribution
    rows = []
    for term, estimate, error in zip(solved.names, solved.estimates, solved.errors):
        t = estimate / error if error else None
        p = None if t is None else 2 * student(float(freedom)).cumulativeProbability(-abs(t))
        rows.append((name, term, estimate, error, t, p, r2, adjusted, solved.rows))
    return rows


def _f(x):
    return None if x is None else float(x)


def summary_table(spark, fitted: list[FittedFormula]) -> DataFrame:
    rows = [r for f in fitted for r in summary_rows(f)]
    schema = (
        "model string, term string, estimate double, std_error double, t_value double, p_value double, "
        "r_squared double, adj_r_squared double, rows bigint"
    )
    return spark.createDataFrame(rows, schema)


def predictions(model: PipelineModel, rows: DataFrame, output: str = "prediction") -> DataFrame:
    """Apply a fitted pipeline; NULL where an input is NULL or a level is unknown."""
    scored = model.transform(rows.withColumn("_x_label", F.lit(None).cast("double")))
    p = F.col("_x_prediction")
    ok = F.coalesce(F.col("_x_known"), F.lit(False)) & ~F.isnan(p)
    keep = [c for c in rows.columns]
    return scored.select(*keep, F.when(ok, p).alias(output))


def formula_terms(formula: Formula, rows: DataFrame) -> ls.Terms:
    """The terms of a formula, with the levels that ``rows`` hold."""
    categorical = [c for c in formula.inputs if c in formula.categorical]
    return ls.Terms(formula.response, category_levels(rows, categorical), formula.numeric)


def _error_sizes(errors: dict[str, Column]) -> list[Column]:
    """Mean absolute and root mean squared errors of weighted rows, over those with an error."""
    out = []
    for prefix, e in errors.items():
        mean = lambda c, e=e: F.sum(c * F.col("weight")) / F.sum(F.when(e.isNotNull(), F.col("weight")))
        out += [mean(F.abs(e)).alias(f"{prefix}mae"), F.sqrt(mean(e * e)).alias(f"{prefix}rmse")]
    return out


def backtest_by_month(name: str, rows: DataFrame) -> DataFrame:
    """Errors of a formula on every month but the first, each by a fit on all earlier months.

    ``rows`` are the formula's training rows with their ``month`` (its first
    day).  They are read once: each month's rows shrink to a triangular factor,
    and the factors of earlier months are merged into the next model.  Rows with
    a category that no fitted row has get no prediction and count as unseen only.
    """
    formula, spark = FORMULAS[name], rows.sparkSession
    cells = cut_lineage(ls.distinct_rows(rows, None, "month", columns=[*formula.inputs, formula.response]))
    terms = formula_terms(formula, cells)
    months = sorted(ls.factors(cells, terms, "month").collect())  # one small factor a month
    models, fitted, earlier = [], 0, None
    for month, n, factor in months:
        if earlier is not None:
            solution = ls.solve(earlier, fitted, terms)
            mean = float(earlier[:, 0] @ earlier[:, -1]) / fitted
            models.append((month, fitted, mean, ls.effects(earlier, solution, terms)))
        part = ls.unpack(factor, len(terms.names) + 1)
        earlier = part if earlier is None else ls.merge([earlier, part])
        fitted += n
    table = spark.createDataFrame(models, "month date, train_rows bigint, mean double, effects map<string,double>")
    tested = cells.join(F.broadcast(table), "month").withColumn("error", ls.predicted(terms) - F.col(formula.response))
    error, seen = F.col("error"), F.when(F.col("error").isNotNull(), F.col("weight"))
    return tested.groupBy("month", "train_rows").agg(
        F.sum("weight").alias("test_rows"),
        (F.sum("weight") - F.coalesce(F.sum(seen), F.lit(0))).alias("unseen_rows"),
        (F.sum(error * seen) / F.sum(seen)).alias("bias"),
        *_error_sizes({"": error, "baseline_": F.when(error.isNotNull(), F.col("mean") - F.col(formula.response))}),
    )


FOLDS = 5


def input_value(name: str, rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Held-out errors of a formula with all its inputs, and without each of them.

    ``rows`` are the formula's training rows with their ``day``; days are dealt
    into folds in turn, and each fold is predicted by fits on the others.  All
    fits come from one triangular factor a fold.
    """
    formula, spark = FORMULAS[name], rows.sparkSession
    dealt = rows.withColumn("fold", F.pmod(F.unix_date("day"), F.lit(folds)))
    cells = cut_lineage(ls.distinct_rows(dealt, None, "fold", columns=[*formula.inputs, formula.response]))
    terms = formula_terms(formula, cells)
    width = len(terms.names) + 1
    found = {fold: (n, ls.unpack(factor, width)) for fold, n, factor in ls.factors(cells, terms, "fold").collect()}
    models = []
    for fold in found:
        others = [part for other, part in found.items() if other != fold]
        for left_out in (None, *formula.inputs):
            effects = {}
            if others:
                factor, n = ls.merge([f for _, f in others]), sum(n for n, _ in others)
                effects = ls.effects(factor, ls.solve(factor, n, terms, without=left_out), terms)
            models.append((fold, left_out or "none", effects))
    table = spark.createDataFrame(models, "fold int, left_out string, effects map<string,double>")
    tested = cells.join(F.broadcast(table), "fold").withColumn("error", ls.predicted(terms) - F.col(formula.response))
    seen = F.sum(F.when(F.col("error").isNotNull(), F.col("weight")))
    sizes = tested.groupBy("left_out").agg(
        seen.alias("test_rows"), F.sum("weight").alias("all_rows"), *_error_sizes({"": F.col("error")})
    )
    every = spark.createDataFrame([(c,) for c in ("none", *formula.inputs)], "left_out string")
    full = F.max(F.when(F.col("left_out") == "none", F.col("rmse"))).over(Window.partitionBy(F.lit(0)))  # over seven rows
    known = F.coalesce("test_rows", F.lit(0))
    return (
        every.join(sizes, "left_out", "left")
        .withColumn("full", full)
        .select(
            "left_out",
            known.alias("test_rows"),
            (F.coalesce("all_rows", F.lit(0)) - known).alias("unseen_rows"),
            "mae",
            "rmse",
            F.round(F.col("rmse") - F.col("full"), 9).alias("rmse_gain"),
        )
    )


def models_by(key: str, name: str, rows: DataFrame) -> DataFrame:
    """A fit of a formula for each value of ``key``, over terms that all of them share.

    Terms that a key's rows can't tell from earlier ones are marked ``dropped``.
    """
    formula = FORMULAS[name]
    terms = formula_terms(formula, rows)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        solved = ls.solve(ls.unpack(group["factor"].iloc[0], len(terms.names) + 1), int(group["n"].iloc[0]), terms)
        rounded = [[None if v is None else round(v, 6) + 0.0 for v in vs] for vs in (solved.estimates, solved.errors)]
        return pd.DataFrame(
            {
                key: group[key].iloc[0],
                "term": solved.names,
                "dropped": [e is None for e in solved.estimates],
                "estimate": rounded[0],
                "std_error": rounded[1],
                "rows": solved.rows,
            }
        )

    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, term string, dropped boolean, "
    schema += "estimate double, std_error double, rows bigint"
    found = ls.factors(ls.side_by_side(ls.distinct_rows(rows, terms, key), key), terms, key)
    return found.groupBy(key).applyInPandas(fit, schema)


def save_fitted(fitted: FittedFormula, path: str) -> None:
    """Store the pipeline model (levels are part of its encoder statement)."""
    fitted.model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ---- scenarios --------------------------------------------------------------------

SCENARIO_CATEGORIES = (
    ("band_choice", "band"),
    ("prob_choice", "fc_rain_prob"),
    ("intensity_choice", "fc_rain_class"),
    ("wind_choice", "fc_wind_class"),
)


def pick_level(choice: Column, levels: list) -> Column:
    """The level at a 0-based index among sorted levels; beyond the end, the last one."""
    arr = F.array(*[F.lit(v) for v in levels])
    idx = F.least(F.greatest(choice, F.lit(0)), F.lit(len(levels) - 1)) + 1
    return F.when(choice.isNotNull(), F.element_at(arr, idx.cast("int")))


def scenario_encoding(scenarios: DataFrame, levels: dict[str, list]) -> DataFrame:
    """Scenario choices to forecast levels learned from the training rows."""
    return scenarios.select(
        "scenario_id",
        *[pick_level(F.col(choice), levels[col]).alias(col) for choice, col in SCENARIO_CATEGORIES],
        F.col("temp_min").cast("double").alias("fc_temp_min"),
        F.col("temp_max").cast("double").alias("fc_temp_max"),
    )


def rain_estimates(model: PipelineModel, encoded: DataFrame, scale: float = 24.0) -> DataFrame:
    """Model prediction per scenario and its post-processed estimate."""
    pred = predictions(model, encoded)
    return pred.select("scenario_id", "prediction", rain_estimate("prediction", scale=scale).alias("estimate"))


