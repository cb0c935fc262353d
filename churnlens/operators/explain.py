"""Which stored features raised or lowered the score of a request."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.impute import MedianImputerModel, ModeImputerModel
from churnlens.operators.keys import restrict_to
from churnlens.operators.model import score
from churnlens.operators.online import DEFAULT_PREFIX, decode_records
from churnlens.schemas import MODEL_FEATURES


def typical_values(model: PipelineModel) -> dict[str, float | str]:
    """Each feature's median or most frequent value over the rows the model was trained on."""
    return {name: value for stage in model.stages if isinstance(stage, (MedianImputerModel, ModeImputerModel))
            for name, value in zip(stage.getInputCols(), stage.getOrDefault("fillValues"), strict=True)}


def explain_predictions(requests: DataFrame, store: DataFrame, model: PipelineModel,
                        prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per found request and model feature, with the feature's effect on the score.

    The effect is the score minus the one the model gives when only this feature has its
    typical value. Each user is scored once, however many requests ask about them.
    """
    typical = typical_values(model)
    asked = requests.dropDuplicates(["request_id"]).select(
        "request_id", "msno", F.concat(F.lit(prefix), F.col("msno")).alias("key"))
    users = decode_records(restrict_to(store, asked, "key"), prefix)

    def variant(changed: str | None):
        return F.struct(F.lit(changed).cast("string").alias("feature"),
                        (F.col(changed) if changed else F.lit(None)).cast("string").alias("value"),
                        *[F.lit(typical[c]).alias(c) if c == changed else F.col(c) for c in MODEL_FEATURES])

    variants = users.select("msno", F.inline(F.array(*map(variant, [None, *MODEL_FEATURES]))))
    scored = score(model, variants, keep=("msno", "feature", "value"))
    # A user has one row for the stored features and one for each change.
    of_user = Window.partitionBy("msno")
    own = F.max(F.when(F.col("feature").isNull(), F.col("churn_probability"))).over(of_user)
    effects = (scored.withColumn("own", own).where("feature is not null")
               .withColumn("effect", F.col("own") - F.col("churn_probability"))
               .withColumn("effect_rank", F.row_number().over(of_user.orderBy(F.desc(F.abs("effect")), "feature"))))
    return asked.join(effects, "msno").select("request_id", "msno", "feature", "value",
                                              F.col("own").alias("churn_probability"), "effect", "effect_rank")
