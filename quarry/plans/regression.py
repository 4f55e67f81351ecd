"""Elastic-net linear regression: clean, split, fit, score and export.

The model is least squares with an elastic-net penalty on standardised
feature and label, with intercept.  With one feature the minimiser has a
closed form in the feature's and label's means, population deviations and
correlation r:

    slope = sign(r) * max(|r| - reg*l1/sy, 0) / (1 + reg*(1-l1)/sy) * sy/sx
    intercept = mean(label) - slope * mean(X)

so a single-feature fit is one aggregate pass over the data (instead of one
pass per optimiser iteration).  Several features are fitted with
``pyspark.ml.regression.LinearRegression``; both give a ``LinearFit`` whose
predictions are plain column arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import finite_double
from quarry.operators.split import random_split
from quarry.session import work_path
from quarry.sources.delimited import read_delimited, write_delimited
from quarry.sources.tables import read_table
from quarry.sources.text import read_text_lines

REG_PARAM = 0.4
L1_RATIO = 0.3
MAX_ITER = 100
SEED = 1
# Penalties compared by cross-validation.
REGULARISATIONS, L1_SHARES = (0.4, 4.0, 40.0), (0.3, 0.8)
TRAIN_FRACTION = 0.7


@dataclass
class LinearFit:
    """Fitted coefficients, intercept and the settings used."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    n_rows: int
    settings: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for f, c in zip(self.features, self.coefficients):
            expr = expr + F.lit(c) * F.col(f)
        return expr


def clean_labelled(df: DataFrame, features: Sequence[str] = ("X",), label: str = "label") -> DataFrame:
    """Rows whose features and label are all non-null; repeats kept."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


@dataclass(frozen=True)
class Moments:
    """Number, means, population variances and covariance of a feature and a label; parts of a table add up."""

    n: int = 0
    mx: float = 0.0
    my: float = 0.0
    xx: float = 0.0
    yy: float = 0.0
    xy: float = 0.0

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        p, q = self.n / n, other.n / n
        dx, dy = other.mx - self.mx, other.my - self.my
        return Moments(
            n, self.mx + q * dx, self.my + q * dy, p * self.xx + q * other.xx + p * q * dx * dx,
            p * self.yy + q * other.yy + p * q * dy * dy, p * self.xy + q * other.xy + p * q * dx * dy,
        )

    def elastic_net(self, reg: float, l1_ratio: float) -> tuple[float, float]:
        """Slope and intercept of the elastic-net model (see the module's description)."""
        if self.n == 0:
            raise ValueError("no rows to fit")
        sx, sy = math.sqrt(self.xx), math.sqrt(self.yy)
        if sx == 0.0 or sy == 0.0:
            return 0.0, self.my
        r = self.xy / (sx * sy)
        shrunk = max(abs(r) - reg * l1_ratio / sy, 0.0) / (1.0 + reg * (1.0 - l1_ratio) / sy)
        slope = math.copysign(shrunk, r) * sy / sx
        return slope, self.my - slope * self.mx

    def squared_error(self, slope: float, intercept: float) -> float:
        """Mean squared difference between the labels and the model's predictions on these rows."""
        off = self.my - intercept - slope * self.mx
        return self.yy - 2 * slope * self.xy + slope * slope * self.xx + off * off


def moments(df: DataFrame, x: str, label: str, *by: Column) -> list[Moments]:
    """The moments of each group of rows, or of the whole table."""
    found = df.groupBy(*by).agg(
        F.count(F.lit(1)), F.avg(x), F.avg(label), F.var_pop(x), F.var_pop(label), F.covar_pop(x, label)
    )
    return [Moments(*values) for values in (r[len(by):] for r in found.collect()) if values[0]]


def fit_linear(
    df: DataFrame,
    features: Sequence[str] = ("X",),
    label: str = "label",
    reg: float = REG_PARAM,
    l1_ratio: float = L1_RATIO,
    max_iter: int = MAX_ITER,
    use_mllib: bool = False,
) -> LinearFit:
    """Fit the elastic-net model; one feature uses the closed form unless ``use_mllib``."""
    settings = {"regParam": reg, "elasticNetParam": l1_ratio, "maxIter": max_iter, "standardization": True, "fitIntercept": True}
    features = list(features)
    if len(features) == 1 and not use_mllib:
        found = sum(moments(df, features[0], label), Moments())
        slope, intercept = found.elastic_net(reg, l1_ratio)
        return LinearFit(features, [slope], intercept, found.n, {**settings, "solver": "closed form"})
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(df)
    lr = LinearRegression(featuresCol="_features", labelCol=label, regParam=reg, elasticNetParam=l1_ratio,
                          maxIter=max_iter, standardization=True, fitIntercept=True)
    model = lr.fit(assembled)
    return LinearFit(features, [float(c) for c in model.coefficients], float(model.intercept),
                     int(model.summary.numInstances), {**settings, "solver": "mllib"})


def model_parameters(model: LinearFit) -> DataFrame:
    """One row: ``slope, intercept, n_rows`` (single-feature model)."""
    spark = SparkSession.getActiveSession()
    row = (model.coefficients[0], model.intercept, model.n_rows)
    return spark.createDataFrame([row], "slope double, intercept double, n_rows bigint")


def predict(model: LinearFit, df: DataFrame) -> DataFrame:
    """``df`` plus ``prediction``."""
    return df.withColumn("prediction", model.prediction())


def train_test_split(df: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """Every row once with ``is_train``, true for a random ``fraction`` of the rows."""
    return random_split(df, fraction, seed, "is_train")


def test_metrics(model: LinearFit, test: DataFrame, label: str = "label") -> DataFrame:
    """RMSE, R^2 and row count of ``model`` on ``test``, in one aggregate pass."""
    scored = predict(model, test)
    err = F.col("prediction") - F.col(label)
    stats = scored.agg(
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        F.var_pop(label).alias("var"),
        F.count(F.lit(1)).alias("n_test"),
    )
    return stats.select(
        F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n_test"))).alias("r2"),
        "n_test",
    )


def tune_penalty(
    df: DataFrame, x: str = "X", label: str = "label", regularisations: Sequence[float] = REGULARISATIONS,
    l1_shares: Sequence[float] = L1_SHARES, folds: int = 3, seed: int = SEED,
) -> tuple[DataFrame, LinearFit]:
    """Compare penalties by cross-validation: ``regularisation, l1_share, rmse``, and the best one's fit on all rows.

    Rows fall into ``folds`` random parts, and each part is predicted by models fitted on the
    others.  The parts' moments give every fit and every error, so one scan serves all settings.
    Of equal errors the first setting wins.
    """
    fold = F.floor(F.rand(seed) * folds)
    parts = moments(df, x, label, fold.alias("fold"))
    everything = sum(parts, Moments())
    rows = []
    for reg in regularisations:
        for l1_share in l1_shares:
            error = 0.0
            for i, part in enumerate(parts):
                others = sum(parts[:i] + parts[i + 1:], Moments())
                error += part.n * part.squared_error(*(others if others.n else part).elastic_net(reg, l1_share))
            rows.append((float(reg), float(l1_share), math.sqrt(max(error, 0.0) / everything.n) if everything.n else None))
    reg, l1_share, _ = min(rows, key=lambda row: row[2] or 0.0)
    slope, intercept = everything.elastic_net(reg, l1_share)
    best = LinearFit([x], [slope], intercept, everything.n, {"regParam": reg, "elasticNetParam": l1_share, "solver": "closed form"})
    return df.sparkSession.createDataFrame(rows, "regularisation double, l1_share double, rmse double"), best


def read_feature_files(spark: SparkSession, path: str, column: str = "X", sep: str = ";") -> DataFrame:
    """The first cell of every line but the header in delimited text files, as text.

    Lines are read one by one, since a reader of delimited files skips blank ones; every row
    of the files gives a row here.  Cells may be quoted but don't span lines.
    """
    lines = read_text_lines(spark, path).where("line_no > 1")
    cells = F.from_csv("line", f"`{column}` string", {"sep": sep, "quote": '"', "escape": '"'})
    return lines.select(cells[column].alias(column))


def score_feature_files(model: LinearFit, spark: SparkSession, src: str, dst: str, sep: str = ";") -> DataFrame:
    """Score every row of the feature files at ``src`` and write ``X, prediction`` as CSV with a header to ``dst``.

    A row without a readable number gets neither; how many there are is printed.  Fails if
    ``dst`` exists.  Returns the written rows.
    """
    column = model.features[0]
    scored = predict(model, read_feature_files(spark, src, column, sep).select(finite_double(column).alias(column)))
    write_delimited(scored.select(column, "prediction"), dst)
    written = read_delimited(spark, dst, schema=f"`{column}` double, prediction double")
    print(f"{written.where(F.col(column).isNull()).count()} rows could not be scored")
    return written


def parse_score_inputs(inputs: DataFrame, column: str = "X") -> DataFrame:
    """Feature text trimmed and read as a finite decimal number; other rows dropped."""
    parsed = inputs.select(finite_double(column).alias(column))
    return parsed.where(F.col(column).isNotNull())


def score_csv(model: LinearFit, inputs: DataFrame, dst: str, sep: str = ",", header: bool = True, column: str = "X") -> DataFrame:
    """Score feature text and write ``X, prediction`` as CSV to ``dst``.

    Fails if ``dst`` already exists.  Returns the written files read back.
    """
    scored = predict(model, parse_score_inputs(inputs, column)).select(column, "prediction")
    scored.write.mode("errorifexists").option("header", str(header).lower()).option("sep", sep).csv(dst)
    spark = inputs.sparkSession
    return spark.read.schema(f"`{column}` double, prediction double").option("header", str(header).lower()).option(
        "sep", sep
    ).csv(dst)


def describe_model(model: LinearFit) -> None:
    """Print the parameter settings and fitted coefficients."""
    for key, value in model.settings.items():
        print(f"{key}: {value}")
    print(f"coefficients {model.coefficients}, intercept {model.intercept}, rows {model.n_rows}")


# ---------------------------------------------------------------------------
# Bindings to a folder of tables.


def labelled_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_points")


def train_test_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return train_test_split(labelled_table(spark, folder)).select("X", "label", "is_train")


def fit_linear_job(spark: SparkSession, folder: str) -> DataFrame:
    model = fit_linear(clean_labelled(labelled_table(spark, folder)))
    describe_model(model)
    return model_parameters(model)


def linear_training_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    train = clean_labelled(labelled_table(spark, folder))
    return predict(fit_linear(train), train).select("X", "label", "prediction")


def score_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    model = fit_linear(clean_labelled(labelled_table(spark, folder)))
    return score_csv(model, read_table(spark, folder, "score_inputs"), work_path(spark, "scores"))


def tune_linear_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare penalties; prints the model with the best one, fitted on all rows."""
    errors, best = tune_penalty(clean_labelled(labelled_table(spark, folder)))
    describe_model(best)
    return errors


def linear_test_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    split = train_test_split(clean_labelled(labelled_table(spark, folder)))
    model = fit_linear(split.where("is_train"))
    return test_metrics(model, split.where(~F.col("is_train")))


def regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split 70/30, fit on the training part, report parameters, score and export."""
    split = train_test_split(clean_labelled(labelled_table(spark, folder)))
    model = fit_linear(split.where("is_train"))
    describe_model(model)
    return score_csv(model, read_table(spark, folder, "score_inputs"), work_path(spark, "scores"))
