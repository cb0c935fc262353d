"""The whole risk report as one JSON document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators import report


def _section(name: str, df: DataFrame, many: bool, order: list[str] | None = None) -> DataFrame:
    """One row ``(section, body)`` where ``body`` is the section as JSON."""
    row = F.struct(*[F.col(c) for c in df.columns if not c.startswith("_")])
    if not many:
        return df.select(F.lit(name).alias("section"), F.to_json(row).alias("body"))
    keyed = df.select(F.struct(*[F.col(c) for c in (order or [])], row.alias("row")).alias("e"))
    return keyed.agg(F.sort_array(F.collect_list("e")).alias("rows")).select(
        F.lit(name).alias("section"), F.to_json(F.transform("rows", lambda e: e["row"])).alias("body"))


def risk_report(scored: DataFrame, model_uri: str, generated_at, watchlist_size: int = 15) -> DataFrame:
    """One row: KPIs, risk bands, behaviour flags, segments and the watchlist as JSON.

    Every section is a small bounded aggregate of the scored snapshot (at most
    a few dozen rows), so the document is assembled from bounded lists only.
    """
    bands = report.risk_overview(scored).withColumn(
        "_o", F.array_position(F.array(*[F.lit(b) for b in report.BANDS]), F.col("risk_band")))
    segments = report.segment_distribution(scored)
    watch = report.watchlist(scored, watchlist_size).withColumn("_o", -F.col("churn_probability"))
    sections = [
        _section("kpis", report.portfolio_kpis(scored), many=False),
        _section("risk_overview", bands, many=True, order=["_o"]),
        _section("behavior_flags", report.behavior_flags(scored), many=True, order=["flag"]),
        _section("segments", segments.withColumn("_o", -F.col("count")), many=True,
                 order=["segment", "_o", "value"]),
        _section("watchlist", watch, many=True, order=["_o", "msno"]),
    ]
    all_sections = reduce(lambda a, b: a.unionByName(b), sections)
    doc = all_sections.agg(F.map_from_entries(F.collect_list(F.struct("section", "body"))).alias("m"))
    names = ["kpis", "risk_overview", "behavior_flags", "segments", "watchlist"]
    body = "{" + ",".join(f'"{n}":' + "%s" for n in names) + "}"
    return doc.select(
        F.lit(model_uri).alias("model_uri"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        F.format_string(body, *[F.col("m")[n] for n in names]).alias("report_json"),
    )
