"""Item codes for order lines that lack a usable one, taken from other lines of the same product name.

Names are compared in lower case and with single spaces.  A name passes on a code only if more
than half of its coded lines carry it, so that names of several products stay without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.curation import CURATED_LINES_SQL
from basketflow.operators.skew import salted_join


def plain_name(name: Column) -> Column:
    """Lower case, runs of Unicode white space as one space, none at the ends; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " ")), F.lit(""))


def is_lost(lines: DataFrame) -> Column:
    """Whether a line has no usable item code: none, one without digits but zero, or one not marked as a code."""
    return (lines.has_gtin == 0) | lines.gtin.isNull() | lines.gtin.rlike("^0*$")


def codes_by_name(lines: DataFrame) -> DataFrame:
    """``name, lines_lost, lines_coded, gtin, share`` of every name with a lost line.

    Lines are counted per name and code first, so a frequent name reaches the second step as a few rows.
    """
    lost = F.coalesce(is_lost(lines), F.lit(True))
    counts = lines.select(plain_name(lines.product_name).alias("name"), F.when(~lost, lines.gtin).alias("gtin")).where(
        "name is not null").groupBy("name", "gtin").agg(F.count("*").alias("n"))
    names = counts.groupBy("name").agg(
        F.coalesce(F.sum(F.when(F.col("gtin").isNull(), F.col("n"))), F.lit(0)).alias("lines_lost"),
        F.coalesce(F.sum(F.when(F.col("gtin").isNotNull(), F.col("n"))), F.lit(0)).alias("lines_coded"),
        F.max(F.when(F.col("gtin").isNotNull(), F.struct("n", "gtin"))).alias("best")).where("lines_lost > 0")
    agreed = F.col("best.n") * 2 > F.col("lines_coded")
    return names.select("name", "lines_lost", "lines_coded", F.when(agreed, F.col("best.gtin")).alias("gtin"),
                        F.when(agreed, F.col("best.n") / F.col("lines_coded")).alias("share"))


def with_recovered_codes(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """All ``lines``; lost ones take the code of their name, if it has one, and are marked as coded."""
    found = codes.where("gtin is not null").select(F.col("name").alias("_name"), F.col("gtin").alias("_found"))
    joined = salted_join(lines.withColumn("_name", plain_name(lines.product_name)), found, ["_name"], "left",
                         salt_cols=["order_id", "product_id", "integration_code"])
    taken = F.coalesce(is_lost(joined), F.lit(True)) & joined._found.isNotNull()
    new = {"gtin": F.when(taken, joined._found).otherwise(joined.gtin),
           "has_gtin": F.when(taken, F.lit(1)).otherwise(joined.has_gtin).cast(lines.schema["has_gtin"].dataType)}
    return joined.select(*[new.get(c, joined[c]).alias(c) for c in lines.columns])


# Reference SQL (DuckDB): codes by product name at the default scope.
CODES_BY_NAME_SQL = rf"""
    WITH lines AS ({CURATED_LINES_SQL}),
    named AS (
      SELECT trim(regexp_replace(lower(product_name),
                  '[\t-\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g')) AS name,
             CASE WHEN has_gtin = 1 AND NOT regexp_full_match(gtin, '0*') THEN gtin END AS gtin
      FROM lines),
    totals AS (
      SELECT name, count(*) - count(gtin) AS lines_lost, count(gtin) AS lines_coded FROM named WHERE name <> '' GROUP BY name),
    best AS (
      SELECT name, gtin, count(*) AS n FROM named WHERE gtin IS NOT NULL GROUP BY name, gtin)
    SELECT t.name, lines_lost, lines_coded, b.gtin, b.n / lines_coded AS share
    FROM totals t LEFT JOIN best b ON b.name = t.name AND 2 * b.n > lines_coded
    WHERE lines_lost > 0
"""
