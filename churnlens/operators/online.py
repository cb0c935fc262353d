"""The online feature store: one string map per user, keyed by a prefix and the user id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.keys import restrict_to
from churnlens.schemas import CATEGORICAL_FEATURES, MODEL_FEATURES, NUMBER_TEXT, NUMERIC_FEATURES, UNKNOWN

DEFAULT_PREFIX = "features:"

STORE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])


def _text(c: str, dtype: str) -> F.Column:
    col = F.col(c)
    if dtype == "date":
        col = F.date_format(col, "yyyy-MM-dd")
    return F.coalesce(col.cast("string"), F.lit(""))


def encode_records(snapshot: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One ``(key, fields)`` record per user: ``snapshot_date`` and the 18 features as text.

    A user with several snapshot rows keeps one of them (the greatest, so the
    choice is stable). NULL becomes empty text; numbers are written so that
    they parse back to the same double.
    """
    cols = ("snapshot_date",) + MODEL_FEATURES
    one = snapshot.groupBy("msno").agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("r")) \
        .select("msno", "r.*")
    return _as_records(one, cols, prefix)


def _as_records(rows: DataFrame, cols, prefix: str) -> DataFrame:
    types = dict(rows.dtypes)
    pairs = []
    for c in cols:
        pairs += [F.lit(c), _text(c, types[c])]
    return rows.select(F.concat(F.lit(prefix), F.col("msno")).alias("key"), F.create_map(*pairs).alias("fields"))


def encode_changes(features: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Records that hold only the model features among the columns of ``features``, one row per user.

    Missing values are written as a snapshot fills them: 0.0 and ``'unknown'``.
    """
    numeric = [c for c in NUMERIC_FEATURES if c in features.columns]
    categorical = [c for c in CATEGORICAL_FEATURES if c in features.columns]
    filled = features.where(F.col("msno").isNotNull()).select(
        "msno", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in categorical])
    return _as_records(filled, numeric + categorical, prefix)


def apply_changes(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The store with the entries of ``changes`` (one row per key) in place of its own.

    Other entries stay, and keys that the store lacks are not added.
    """
    changed = changes.select("key", F.col("fields").alias("_changed"))
    return store.join(changed, "key", "left").select("key", F.transform_values(
        "fields", lambda name, old: F.coalesce(F.try_element_at(F.col("_changed"), name), old)).alias("fields"))


def upsert(store: DataFrame, records: DataFrame) -> DataFrame:
    """The store with ``records`` replacing or adding their keys; other keys are kept."""
    kept = store.join(records.select("key"), "key", "left_anti")
    return kept.unionByName(records)


def decode_records(store: DataFrame, prefix: str = DEFAULT_PREFIX, dated: bool = False) -> DataFrame:
    """Typed model features from stored maps; ``msno`` is the key without the prefix.

    Missing or empty numeric text is 0.0 and any other non-numeric text fails
    the job; missing or empty categorical text is ``'unknown'``. With ``dated`` the
    stored ``snapshot_date`` comes along.
    """
    fields = F.col("fields")
    cols = [F.col("key").substr(F.lit(len(prefix) + 1), F.length("key")).alias("msno")]
    for c in NUMERIC_FEATURES:
        text = F.nullif(F.try_element_at(fields, F.lit(c)), F.lit(""))
        number = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
        bad = text.isNotNull() & number.isNull()
        cols.append(F.when(bad, F.raise_error(F.concat(F.lit(f"non-numeric {c}: "), text)))
                    .otherwise(F.coalesce(number, F.lit(0.0))).alias(c))
    for c in CATEGORICAL_FEATURES:
        text = F.nullif(F.try_element_at(fields, F.lit(c)), F.lit(""))
        cols.append(F.coalesce(text, F.lit(UNKNOWN)).alias(c))
    if dated:
        cols.append(F.try_element_at(fields, F.lit("snapshot_date")).cast("date").alias("snapshot_date"))
    return store.select(*cols)


def lookup(requests: DataFrame, store: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every request row with ``found`` and the stored map; keys match exactly (no trimming).

    The store is narrowed to the requested keys before the join. It holds a key at
    most once, so adaptive execution can split a popular key's requests.
    """
    keyed = requests.withColumn("key", F.concat(F.lit(prefix), F.col("msno")))
    hits = restrict_to(store, keyed, "key").select("key", "fields", F.lit(True).alias("_found"))
    return keyed.join(hits, "key", "left").select(
        "request_id", "msno", F.coalesce(F.col("_found"), F.lit(False)).alias("found"), "fields")
