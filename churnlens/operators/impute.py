"""Missing-value imputation fitted on training rows: exact medians and modes.

Both estimators are ``pyspark.ml`` stages that save and load with the rest of
a pipeline. Medians are exact without gathering or ordering a column: an
approximate quantiles propose a value on each side, and counting the values below and equal
to them tells whether one is the wanted value, or that it lies between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAND_ACCURACY = 1_000


def long_form(df: DataFrame, cols, value_type: str) -> DataFrame:
    """``(feature, value)`` rows for the non-NULL values of ``cols``."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value")) for c in cols
    ])).alias("s")).select("s.feature", "s.value")
    return stacked.where(F.col("value").isNotNull())


@dataclass
class _Search:
    """The value at ``rank`` (from 0) among the ``size`` values of a column between two others."""

    column: str
    rank: int
    size: int
    low: float | None = None
    high: float | None = None

    def value(self) -> Column:
        """The column where it lies between the two, else NULL."""
        value = F.col(self.column)
        inside = F.lit(True)
        if self.low is not None:
            inside = inside & (value > self.low)
        if self.high is not None:
            inside = inside & (value < self.high)
        return F.when(inside, value)

    def aims(self, accuracy: int) -> list[float]:
        """Quantiles on both sides of the rank, further off than the approximation errs."""
        at, margin = (self.rank + 0.5) / self.size, 2 / accuracy
        return [max(0.0, at - margin), min(1.0, at + margin)]

    def narrow(self, pivots: list[float], below: list[int], equal: list[int]) -> float | None:
        """Go on between the pivots around the rank; a pivot that is the value itself is returned."""
        rank, size = self.rank, self.size
        for pivot, less, same in zip(pivots, below, equal, strict=True):
            if less <= rank < less + same:
                return pivot
            if rank < less:
                self.high, self.size = pivot, self.size - (size - less)
                break
            self.low, self.rank, self.size = pivot, rank - less - same, size - less - same
        return None


def median_table(df: DataFrame, cols, accuracy: int = BAND_ACCURACY) -> DataFrame:
    """Exact medians per column: ``(feature, median)``, the mean of the two middle values
    for an even count and NULL for a column without values. Repeated rows count each time.

    All columns are searched together, by aggregates over whole rows. Each turn leaves
    about ``4 / accuracy`` of the values between the bounds, so that few turns are needed
    at any size; a handful of numbers per column comes back to the driver.
    """
    cols = list(cols)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    counts = values.agg(*[F.count(c).alias(c) for c in cols]).first()
    found: dict[tuple[str, int], float] = {}
    searches = {(c, rank): _Search(c, rank, counts[c])
                for c in cols if counts[c] for rank in {(counts[c] - 1) // 2, counts[c] // 2}}
    while searches:
        tried = list(searches.values())
        pivots = values.agg(*[F.percentile_approx(s.value(), s.aims(accuracy), accuracy).alias(f"pivots{i}")
                              for i, s in enumerate(tried)]).first()
        sides = values.agg(*[F.count_if(test).alias(f"{name}{i}_{j}") for i, (s, ps) in enumerate(zip(tried, pivots, strict=True))
                             for j, p in enumerate(ps)
                             for name, test in (("below", s.value() < p), ("equal", s.value() == p))]).first()
        for i, (key, search) in enumerate(list(searches.items())):
            value = search.narrow(pivots[i], *[[sides[f"{name}{i}_{j}"] for j in range(2)] for name in ("below", "equal")])
            if value is not None:
                found[key] = value
                del searches[key]
    medians = [(c, (found[c, (counts[c] - 1) // 2] + found[c, counts[c] // 2]) / 2 if counts[c] else None) for c in cols]
    return df.sparkSession.createDataFrame(medians, "feature string, median double")


def mode_table(df: DataFrame, cols) -> DataFrame:
    """Most frequent non-NULL value per column, ties to the smallest in code-point order."""
    cols = list(cols)
    counts = long_form(df, cols, "string").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    best = counts.groupBy("feature").agg(F.max("cnt").alias("cnt"))
    modes = counts.join(best, ["feature", "cnt"]).groupBy("feature").agg(F.min("value").alias("mode"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(modes, "feature", "left")


def null_counts(df: DataFrame, cols) -> DataFrame:
    """``(feature, filled)``: rows whose value is NULL, per column."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], list(cols), "feature", "filled").select(
        "feature", F.col("filled").cast("long"))


class _FillParams(HasInputCols):
    fillValues = Param(Params._dummy(), "fillValues", "fitted fill value per input column",
                       typeConverter=TypeConverters.identity)


class _FillModel(Model, _FillParams, DefaultParamsReadable, DefaultParamsWritable):
    cast_to = "double"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = dict(zip(self.getInputCols(), self.getOrDefault(self.fillValues)))
        replaced = {
            c: F.coalesce(F.col(c).cast(self.cast_to), F.lit(v).cast(self.cast_to))
            for c, v in fills.items() if v is not None
        }
        return dataset.withColumns(replaced) if replaced else dataset


class MedianImputerModel(_FillModel):
    """Fills NULLs of numeric columns with medians fitted on training rows."""

    cast_to = "double"


class ModeImputerModel(_FillModel):
    """Fills NULLs of categorical columns with the most frequent training value."""

    cast_to = "string"


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of exact per-column medians."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        table = {r["feature"]: r["median"] for r in median_table(dataset, cols).collect()}
        model = MedianImputerModel()
        model._set(inputCols=cols, fillValues=[table.get(c) for c in cols])
        return model


class ModeImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of the most frequent value per categorical column."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        cols = self.getInputCols()
        table = {r["feature"]: r["mode"] for r in mode_table(dataset, cols).collect()}
        model = ModeImputerModel()
        model._set(inputCols=cols, fillValues=[table.get(c) for c in cols])
        return model
