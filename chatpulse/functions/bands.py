"""Sentiment bands: five labels read off a polarity score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOXIC = "toxic"
NOT_NICE = "not nice"
NEUTRAL = "neutral"
SOMEWHAT_NICE = "somewhat nice"
NICE = "nice"

# Band labels from most negative to most positive.
BANDS = (TOXIC, NOT_NICE, NEUTRAL, SOMEWHAT_NICE, NICE)


# Scores on which the five ranges meet; with strict banding they get no label.
EDGES = (-1.0, -0.5, 0.5, 1.0)


def band(score: Column | str, strict: bool = False) -> Column:
    """Band of a score compared as a double.

    toxic below -0.5; not nice from -0.5 to below 0; neutral at 0; somewhat nice above 0 up to
    0.5; nice above 0.5; null for null. A stored float is widened to the double it holds, so a
    float just below 0.5 stays somewhat nice. With `strict`, the edge scores -1, -0.5, 0.5 and
    1 get no band, for charts that draw the ranges as open intervals.
    """
    s = (F.col(score) if isinstance(score, str) else score).cast("double")
    if strict:
        return F.when(~s.isin(*EDGES), band(s))
    return (F.when(s < -0.5, TOXIC)
            .when(s < 0, NOT_NICE)
            .when(s == 0, NEUTRAL)
            .when(s <= 0.5, SOMEWHAT_NICE)
            .when(s > 0.5, NICE))


def pivot_bands(counts, index_col: str, value_col: str = "n"):
    """Wide form of a (index, band, n) grid: one row per index value, one column per band in
    BANDS order, 0 where a cell is empty. Listing the bands avoids a pass to discover them."""
    return (counts.groupBy(index_col).pivot("band", list(BANDS)).agg(F.sum(value_col))
            .fillna(0, subset=list(BANDS)))


def band_order(b: Column | str) -> Column:
    """Position of a band in BANDS, for charts drawn from toxic to nice."""
    c = F.col(b) if isinstance(b, str) else b
    return F.array_position(F.array(*[F.lit(x) for x in BANDS]), c).cast("int")
