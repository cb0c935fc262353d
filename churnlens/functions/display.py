"""Display labels used by the risk report (Vietnamese, as shown to retention staff)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk band display labels, and the label of a value outside the three bands.
RISK_BAND_LABELS = {"high": "Nguy cơ cao", "medium": "Cần theo dõi", "low": "Ổn định"}
RISK_BAND_FALLBACK = "Chưa phân loại"

# Gender display labels, keyed by trimmed lower-case value.
GENDER_LABELS = {"male": "Nam", "female": "Nữ", "unknown": "Chưa rõ", "": "Chưa rõ"}

# Label of an unknown or empty city or payment method.
UNKNOWN_LABEL = "Chưa rõ"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _map_literal(mapping: dict[str, str]) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def _unicode_trim(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def translate(col: Column | str, mapping: dict[str, str], fallback: Column | str | None = None) -> Column:
    """Look ``col`` up in ``mapping``; unmapped values give ``fallback`` (default: the value)."""
    c = _c(col)
    fb = c if fallback is None else (F.lit(fallback) if isinstance(fallback, str) else fallback)
    return F.coalesce(F.try_element_at(_map_literal(mapping), c), fb)


def risk_band_label(band: Column | str, labels: dict[str, str] | None = None,
                    fallback: str = RISK_BAND_FALLBACK) -> Column:
    """Display label of a risk band; anything else gets ``fallback``."""
    return translate(F.lower(_c(band)), labels or RISK_BAND_LABELS, F.lit(fallback))


def gender_label(gender: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Display label of a gender, matched after trimming and lower-casing; others pass through."""
    g = _c(gender)
    return F.coalesce(
        F.try_element_at(_map_literal(labels or GENDER_LABELS), F.lower(_unicode_trim(g))), g
    )


def unknown_label(value: Column | str, label: str = UNKNOWN_LABEL) -> Column:
    """Show ``'unknown'`` and empty text as ``label``; other values pass through."""
    v = _c(value)
    return F.when(v.isin("unknown", "") | v.isNull(), F.lit(label)).otherwise(v)
