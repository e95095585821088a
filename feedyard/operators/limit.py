"""Row caps: any n rows, or the first n in a stated order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.text import numeric_text


GROUPED = 4  # first characters by which rows are counted to find a cut-off


def numeric_first_order(column: str, tie_columns: list[str]) -> list[Column]:
    """Sort keys: texts that are only ASCII digits (spaces trimmed) first, by their
    number; all other texts after them; ties by ``column`` then ``tie_columns`` in code
    point order with nulls last. Numbers of any length compare exactly."""
    digits = numeric_text(column)
    significant = F.regexp_replace(digits, "^0+", "")
    keys = [
        digits.isNull().asc(),
        F.length(significant).asc_nulls_last(),
        significant.asc_nulls_last(),
        F.col(column).asc_nulls_last(),
    ]
    keys += [F.col(c).asc_nulls_last() for c in tie_columns if c != column]
    return keys


def rows_to_cut_off(df: DataFrame, n: int, column: str) -> DataFrame:
    """The rows of ``df`` that can be among the first ``n`` in :func:`numeric_first_order`.

    Rows are counted by the kind, length and first characters of their value, and only those up to
    the group in which the ``n``-th row falls are kept. Counts are added up before any shuffle, so
    this costs one more scan of the column, and a sort then never sees the other rows.
    """
    digits = numeric_text(column)
    significant = F.regexp_replace(digits, "^0+", "")
    start = F.substring(F.coalesce(significant, F.col(column), F.lit("")), 1, GROUPED)
    group = F.struct(digits.isNull().alias("text"), F.col(column).isNull().alias("missing"),
                     F.coalesce(F.length(significant), F.lit(0)).alias("length"), start.alias("start"))
    counts = df.groupBy(group.alias("group")).count()
    totals = counts.select("group", F.sum("count").over(Window.orderBy("group")).alias("total"))
    last = totals.where(F.col("total") >= n).agg(F.min("group")).scalar()
    return df.where(F.coalesce(group <= last, F.lit(True)))


def top_rows(df: DataFrame, n: int, keys: list[Column]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``keys`` order.

    Input partitions are dealt into as many groups as a shuffle has partitions. Each task and then
    each group hands on at most ``n`` rows, so the last task's work doesn't grow with the input.
    """
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy("_group").orderBy(*keys)
    firsts = (df.withColumn("_group", F.spark_partition_id() % groups)
              .withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") <= n)
              .drop("_group", "_rank"))
    return firsts.orderBy(*keys).limit(n)


def cap(df: DataFrame, n: int | None, order_by: str | None = None) -> DataFrame:
    """At most ``n`` rows of ``df``.

    Without ``order_by`` which rows is open: each partition stops after ``n`` rows and
    one final task keeps ``n`` of them. With ``order_by`` the first ``n`` rows in
    :func:`numeric_first_order` are kept; rows beyond a counted cut-off are never sorted. ``None`` means no cap.
    """
    if n is None:
        return df
    if order_by is None:
        return df.limit(n)
    return top_rows(rows_to_cut_off(df, n, order_by), n, numeric_first_order(order_by, df.columns))
