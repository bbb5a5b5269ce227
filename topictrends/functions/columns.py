"""Column expressions shared by the jobs; all are built-in JVM functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from topictrends import schema as S


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """`YYYY Qn` from a year and a quarter string; NULL when either is NULL."""
    y = F.col(year) if isinstance(year, str) else year
    q = F.col(quarter) if isinstance(quarter, str) else quarter
    return F.concat(y.cast("string"), F.lit(" "), q)


WELL_FORMED_LABEL = r"^[0-9]{4} Q[1-4]\z"


def label_index(label: Column) -> Column:
    """Consecutive quarter number of a well-formed label (year * 4 + quarter - 1)."""
    return label.substr(1, 4).cast("int") * 4 + label.substr(7, 1).cast("int") - 1


def index_label(index: Column) -> Column:
    """Inverse of `label_index`."""
    return F.concat(
        F.floor(index / 4).cast("string"), F.lit(" Q"), (F.pmod(index, F.lit(4)) + 1).cast("string")
    )


def text_digest(text: Column | str = "text") -> Column:
    """Stands in for a passage's text where only equality matters; NULL stays NULL."""
    return F.sha2(text, 256)


def array_length(c: Column | str) -> Column:
    """Number of elements, 0 for NULL whatever the session's ANSI mode."""
    return F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0))


def missing_as_null(c: Column) -> Column:
    """NaN becomes NULL, so that every measure skips both."""
    return F.nanvl(c, F.lit(None).cast("double"))


def stress_measures(score: str = S.SCORE) -> list[Column]:
    """Mean, sample standard deviation and count of the non-missing scores."""
    x = missing_as_null(F.col(score))
    return [
        F.avg(x).alias("avg_fs_stress_score"),
        F.stddev_samp(x).alias("std_fs_stress_score"),
        F.count(x).alias("count"),
    ]


def qualifying_tags(topics: Sequence[str] | Column, threshold: float | Column) -> Column:
    """The tags whose label is a chosen topic and whose score reaches the threshold.

    Label and score are tested on the same tag. A NULL label or score never
    qualifies; a NaN score passes every threshold, since NaN orders above all
    numbers. The threshold is compared as a double.
    """
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold)).cast("double")
    if isinstance(topics, Column):
        def keep(t: Column) -> Column:
            return F.coalesce(F.array_contains(topics, t["label"]), F.lit(False)) & (t["score"] >= thr)
    else:
        chosen = list(topics)

        def keep(t: Column) -> Column:
            return t["label"].isin(chosen) & (t["score"] >= thr)

    return F.filter(F.col("topics"), keep)


def first_qualifying_label(topics: Sequence[str] | Column, threshold: float | Column) -> Column:
    """Label of the first qualifying tag in array order, NULL when none qualifies."""
    return F.get(qualifying_tags(topics, threshold), 0)["label"]


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
