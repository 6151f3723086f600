"""Regression models for forecasting quarterly scores and imputing missing citation counts."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    expm1,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    regr_sxx,
    regr_sxy,
    struct,
    when,
)

from pubimpact.functions.cells import list_size
from pubimpact.functions.periods import quarter_index
from pubimpact.operators.papers import PAPER_KEY
from pubimpact.operators.series import sum_by_quarter
from pubimpact.schemas import COVERED_YEARS
from pubimpact.sources.folders import materialize

MIN_HISTORY_QUARTERS = 8

# Prior strengths that shrink each class's trend and seasonal effects towards zero.
# They only matter for short histories.
_TREND_PRIOR = 20.0
_SEASON_PRIOR = 1.0

_CLASS_FEATURES = 256


def _to_log(value: Column) -> Column:
    return log1p(when(value < 0, 0.0).otherwise(value))


def _from_log(value: Column) -> Column:
    """Invert `_to_log`, clamping the input so the result is finite and non-negative."""
    return expm1(least(greatest(value, lit(0.0)), lit(700.0)))


def forecast_year(
    series: DataFrame,
    year: int = COVERED_YEARS[-1],
    min_history: int = MIN_HISTORY_QUARTERS,
) -> DataFrame:
    """Forecast each class's quarterly scores for `year` from earlier years, alongside the actuals.

    The model is a linear trend on the log scores plus a seasonal effect, the mean residual for
    each quarter of the year. Least squares has a closed-form solution here, so all classes are
    fitted with built-in aggregate functions.
    """
    quarter = col("pub_quarter")
    score = col("total_score")
    is_training = (col("pub_year") < year) & score.isNotNull()
    time_index = quarter_index(col("pub_year").cast("double") - year, quarter)
    observations = sum_by_quarter(series).withColumns(
        {"x": when(is_training, time_index), "y": when(is_training, _to_log(score))}
    )
    class_window = Window.partitionBy("class_code")
    regularized_sxx = regr_sxx("y", "x").over(class_window) + _TREND_PRIOR
    slope = regr_sxy("y", "x").over(class_window) / regularized_sxx
    intercept = avg("y").over(class_window) - slope * avg("x").over(class_window)
    residual = col("y") - col("level") - col("slope") * col("x")

    def forecast_quarter(quarter_num: int) -> Column:
        quarter_residual = when(quarter == quarter_num, residual)
        seasonal_effect = coalesce(F.sum(quarter_residual), lit(0.0)) / (
            count(quarter_residual) + _SEASON_PRIOR
        )
        log_forecast = (
            F.max("level") + F.max("slope") * (quarter_num - 1) + seasonal_effect
        )
        actual = F.max(
            when((col("pub_year") == year) & (quarter == quarter_num), score)
        )
        return struct(
            lit(quarter_num).alias("pub_quarter"),
            actual.alias("actual_score"),
            _from_log(log_forecast).alias("forecast_score"),
        )

    return (
        observations.withColumns({"slope": slope, "level": intercept})
        .groupBy("class_code")
        .agg(
            count("y").alias("history"),
            array(*map(forecast_quarter, range(1, 5))).alias("quarters"),
        )
        .filter(col("history") >= min_history)
        .select("class_code", inline("quarters"))
    )


def estimate_citations(papers: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Return `predicted_citations` for papers that have no citation count or are `held_out`.

    Fits a ridge regression of the log citation count on date, source weight, author count,
    reference count and classes, in a single pass over all other papers.
    """
    is_training = col("citation_count").isNotNull()
    if held_out is not None:
        is_training &= ~held_out
    papers = materialize(papers)
    training_papers = papers.filter(is_training)
    target_papers = papers.filter(~is_training)
    if training_papers.isEmpty():
        predictions = target_papers.withColumn("prediction", lit(0.0))
    else:
        labelled = training_papers.withColumn("label", _to_log(col("citation_count")))
        model = GeneralizedLinearRegression(regParam=1e-3).fit(
            _with_citation_features(labelled)
        )
        predictions = model.transform(_with_citation_features(target_papers))
    predicted_citations = _from_log(col("prediction")).alias("predicted_citations")
    return predictions.select(*PAPER_KEY, "citation_count", predicted_citations)


def _with_citation_features(papers: DataFrame) -> DataFrame:
    years = datediff("public_date", lit(f"{COVERED_YEARS[0]}-01-01")) / 365.25
    # Clip outliers: dates far from the covered years would otherwise dominate the fit.
    years = when(years < -10, -10.0).when(years > 20, 20.0).otherwise(years)
    base_features = {
        "years": years,
        "weight": _to_log(col("source_weight")),
        "authors": _to_log(col("author_count")),
        "references": _to_log(col("ref_count")),
    }
    numeric_features = {
        **{name: coalesce(value, lit(0.0)) for name, value in base_features.items()},
        **{f"no_{name}": value.isNull() for name, value in base_features.items()},
        "years_squared": coalesce(years * years, lit(0.0)),
        "class_count": list_size(col("classes")),
    }
    # A paper's first class is its main class, so it is also encoded as a separate feature.
    main_class = concat_ws(" ", lit("main"), get("classes", 0))
    terms = array_append(coalesce("classes", array()), main_class)
    hashed = HashingTF(
        numFeatures=_CLASS_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="class_flags",
    ).transform(papers.withColumns({**numeric_features, "terms": terms}))
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "class_flags"], outputCol="features"
    )
    return assembler.transform(hashed)
