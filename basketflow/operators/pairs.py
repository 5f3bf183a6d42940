"""Labelled menu-item pairs and item texts for the text-pair matcher.

Positives are all unordered pairs of items within a section: a self equi-join
on the section with ``a.item_id < b.item_id``.  The output is quadratic in a
section's size, so large sections are split: the left side is hashed into
``ceil(size / salt_rows)`` buckets and the right side is replicated per
bucket, which bounds the pairs any one task emits.  No pair is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.text import clean_field
from basketflow.operators.baselines import seeded_hash
from basketflow.operators.numbering import number_rows

TEXT_FIELDS = ["product_name", "product_description", "section_name"]


def menu_items(menu: DataFrame) -> DataFrame:
    """One row per item id (repeated rows are copies) with cleaned text fields."""
    return menu.dropDuplicates(["item_id"]).select(
        "item_id", "id_section", *[clean_field(F.col(c)).alias(c) for c in TEXT_FIELDS])


def same_section_pairs(items: DataFrame, salt_rows: int = 256) -> DataFrame:
    """``item_a, item_b``: every unordered pair of distinct items sharing ``id_section``."""
    sizes = items.groupBy("id_section").agg(F.count(F.lit(1)).alias("_size"))
    salted = items.join(sizes, "id_section").withColumn(
        "_buckets", F.greatest(F.lit(1), F.ceil(F.col("_size") / salt_rows)).cast("int"))
    left = salted.select("id_section", F.col("item_id").alias("item_a"),
                         F.pmod(F.xxhash64("item_id"), F.col("_buckets")).cast("int").alias("_salt"))
    right = salted.select("id_section", F.col("item_id").alias("item_b"),
                          F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt"))
    return (left.join(right, ["id_section", "_salt"]).where(F.col("item_a") < F.col("item_b"))
            .select("item_a", "item_b"))


def random_partners(pairs: DataFrame, items: DataFrame, seed: int = 42) -> DataFrame:
    """For every pair, a uniformly drawn item (with replacement) keyed by the pair: ``item_a, item_b``."""
    numbered = number_rows(items.select("item_id"), order_cols=["item_id"]).select(
        F.col("_pos").alias("_slot"), F.col("item_id").alias("item_b"))
    n = numbered.count()
    draws = pairs.select("item_a", F.pmod(seeded_hash(seed, F.col("item_a"), F.col("item_b")), F.lit(n)).alias("_slot"))
    return draws.join(numbered, "_slot").select("item_a", "item_b")


def labelled_pairs(menu: DataFrame, seed: int = 42, positive_label: int = 1, salt_rows: int = 256) -> DataFrame:
    """Similar (same-section) and dissimilar (random partner) pairs with both items' texts.

    Rows come in a seeded shuffle order.
    """
    items = menu_items(menu)
    pos = same_section_pairs(items, salt_rows)
    neg = random_partners(pos, items, seed)
    labelled = (pos.withColumn("target", F.lit(positive_label))
                .unionByName(neg.withColumn("target", F.lit(1 - positive_label))))
    texts = items.select("item_id", *TEXT_FIELDS)
    a = texts.select(F.col("item_id").alias("item_a"), *[F.col(c).alias(c + "_a") for c in TEXT_FIELDS])
    b = texts.select(F.col("item_id").alias("item_b"), *[F.col(c).alias(c + "_b") for c in TEXT_FIELDS])
    out = labelled.join(a, "item_a").join(b, "item_b")
    cols = ["item_a", "product_name_a", "product_description_a", "section_name_a",
            "item_b", "product_name_b", "product_description_b", "section_name_b", "target"]
    order = seeded_hash(seed, F.col("item_a"), F.col("item_b"), F.col("target"))
    return out.withColumn("_h", order).orderBy("_h", "item_a", "item_b", "target").select(
        *[F.col(c).cast("int") if c == "target" else F.col(c) for c in cols])


def item_texts(menu: DataFrame) -> DataFrame:
    """``item_id, text``: section, name and description joined by single spaces after cleaning."""
    items = menu_items(menu)
    return items.select("item_id", F.concat_ws(" ", "section_name", "product_name", "product_description").alias("text"))


def stack_text_columns(pairs: DataFrame, cols: list[str], out: str = "text") -> DataFrame:
    """Every listed text column of every row as one column of texts (one output row per value)."""
    return pairs.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(out))
