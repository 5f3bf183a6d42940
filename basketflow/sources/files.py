"""CSV, text and JSON sources and sinks.

Readers always declare column types, so item codes keep their leading zeros.
Writers produce a new folder each time and return the rows read back with the
same declared types, which is both the hand-off format and its check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keep text exactly as it is: outer white space, quotes, backslashes and line breaks within a value.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "lineSep": "\n"}

INTERACTIONS_SCHEMA = "user_id bigint, item_id string"

PAIR_COLUMNS = ["item_a", "product_name_a", "product_description_a", "section_name_a",
                "item_b", "product_name_b", "product_description_b", "section_name_b", "target"]
PAIR_TEXT_COLUMNS = [c for c in PAIR_COLUMNS if c not in ("item_a", "item_b", "target")]


def export_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",",
               max_rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as CSV files under ``path``; return them read back with ``df``'s schema."""
    writer = df.write.mode("errorifexists").option("header", header).option("sep", sep).options(**EXACT_TEXT)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    writer.csv(path)
    return read_csv(df.sparkSession, path, df.schema, header=header, sep=sep)


def write_csv_shards(df: DataFrame, path: str, shard_rows: int = 100_000, header: bool = True,
                     sep: str = ",") -> DataFrame:
    """Write size-bounded CSV shards (at most ``shard_rows`` rows per file) with a header."""
    return export_csv(df, path, header=header, sep=sep, max_rows_per_file=shard_rows)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True,
             sep: str = ",") -> DataFrame:
    """Read CSV files (a folder or a glob pattern) with declared types."""
    return (spark.read.schema(schema).option("header", header).option("sep", sep).option("multiLine", True)
            .options(**EXACT_TEXT).csv(path))


def read_interactions_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """``user_id bigint, item_id string`` interactions from one file, a folder or a glob."""
    return read_csv(spark, pattern, INTERACTIONS_SCHEMA)


def read_csv_inferred(spark: SparkSession, path: str, string_cols: list[str], header: bool = True) -> DataFrame:
    """CSV with inferred types, except ``string_cols``, which are pinned to strings.

    Inference would turn zero-padded codes into numbers; the inferred schema
    is taken from a first pass and then overridden before the real read.
    """
    inferred = (spark.read.option("header", header).option("inferSchema", True).option("multiLine", True)
                .options(**EXACT_TEXT).csv(path).schema)
    fields = [T.StructField(f.name, T.StringType() if f.name in string_cols else f.dataType, True)
              for f in inferred.fields]
    return read_csv(spark, path, T.StructType(fields), header=header)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Pair shards: ';'-separated, nine text columns, malformed records and non-integer targets skipped."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in PAIR_COLUMNS])
    raw = (spark.read.schema(schema).option("header", True).option("sep", ";")
           .option("mode", "DROPMALFORMED").option("multiLine", True).options(**EXACT_TEXT).csv(path))
    typed = raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in PAIR_TEXT_COLUMNS else F.col(c)
                         for c in PAIR_COLUMNS[:-1]],
                       F.col("target").try_cast("int").alias("target"))
    return typed.where(F.col("target").isNotNull() & F.col("item_a").isNotNull() & F.col("item_b").isNotNull())


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One text per line, as column ``text``."""
    return spark.read.text(path).select(F.col("value").alias("text"))


def write_text_lines(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write one value of ``column`` per line (no header); return the lines read back."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
    return read_text_lines(df.sparkSession, path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON lines; return them read back with the same schema."""
    df.write.mode("errorifexists").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
