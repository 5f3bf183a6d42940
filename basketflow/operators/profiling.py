"""Column profiles of text files: types found from every value, and what the columns hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER = "^-?[0-9]+$"
NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def profile_columns(rows: DataFrame, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per column of ``rows``, whose columns are all text.

    ``type`` is ``integer`` or ``decimal`` if every value is such a number, else
    ``text``; ``text_columns`` and columns without values are text.  Numbers are compared
    as numbers for ``min_value`` and ``max_value``, text in binary order.  Values are
    counted per column and value first, so the second step sees distinct values only.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(f"`{c}`"), F.lit("")).alias("value"))
                      for c in rows.columns])
    values = rows.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    value = F.col("value")
    # Decimals tell apart whole numbers that are equal as doubles.
    number = F.when(value.isNotNull(), F.struct(value.try_cast("double").alias("a"), value.try_cast("decimal(38,10)").alias("b"),
                                                value.alias("value")))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.bool_and(value.rlike(WHOLE_NUMBER)).alias("whole"), F.bool_and(value.rlike(NUMBER)).alias("numeric"),
        F.min("value").alias("first"), F.max("value").alias("last"), F.min(number).alias("least"), F.max(number).alias("most"))
    names = rows.sparkSession.createDataFrame([(c,) for c in rows.columns], "column_name string")
    found = names.join(found, "column_name", "left").fillna(0, ["rows", "missing", "distinct_values"])
    kind = (F.when(F.col("column_name").isin(*text_columns), "text").when(F.col("whole"), "integer")
            .when(F.col("numeric"), "decimal").otherwise("text"))
    return found.withColumn("type", kind).select(
        "column_name", "type", "rows", "missing", "distinct_values",
        F.when(F.col("type") == "text", F.col("first")).otherwise(F.col("least.value")).alias("min_value"),
        F.when(F.col("type") == "text", F.col("last")).otherwise(F.col("most.value")).alias("max_value"))
