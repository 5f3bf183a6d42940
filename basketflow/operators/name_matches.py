"""Most similar items by name, scored with the text encoder of the pair matcher.

Items that share a name share their scores, so every distinct name is encoded and searched once.
Word order, case and punctuation don't count: names with the same tokens are the same.  Of a name's items
only the ``k + 1`` smallest ids can be in anyone's list, as ties go to the smallest id and an item
leaves out only itself, so no other item is a candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.text import tokens
from basketflow.operators import pair_matcher, retrieval, text
from basketflow.session import materialize

_ID_DIGITS = 19  # ids as text of equal length sort as numbers


def match_items(items: DataFrame, weights: dict, vocabulary: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, match_id, score, same_section``: the ``k`` other items with the greatest logit for each item.

    ``items`` has ``item_id`` (not negative), ``id_section`` and ``product_name``; rows of equal id count once.
    Items whose name has no token, null names included, take no part.  Ties go to the smaller id.
    """
    name = F.concat_ws(" ", F.array_sort(tokens(F.col("product_name"))))
    named = materialize(items.dropDuplicates(["item_id"]).select("item_id", "id_section", name.alias("name")).where("name != ''"))
    names = named.select("name").distinct()
    encoded = text.encode_texts(names, vocabulary, key="name", column="name")
    vectors = materialize(pair_matcher.encode_names(encoded, weights, ["name"]))
    place = F.row_number().over(Window.partitionBy("name").orderBy("item_id"))
    candidates = named.withColumn("place", place).where(F.col("place") <= k + 1).join(vectors, "name").select(
        F.lpad(F.col("item_id").cast("string"), _ID_DIGITS, "0").alias("item_id"), "vector")
    found = materialize(retrieval.exact_top_k(vectors, candidates, k + 1, ["name"]))
    # One short list per name, given to each of its items; a frequent name's items are spread by the join.
    best = found.select(F.col("item_id").cast("bigint").alias("match_id"), "name", "rank",
                        (F.col("score") + float(weights["bias"][0])).alias("score")).join(
        named.select(F.col("item_id").alias("match_id"), F.col("id_section").alias("match_section")), "match_id")
    lists = best.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("rank", "match_id", "score", "match_section"))).alias("best"))
    others = F.slice(F.filter("best", lambda m: m["match_id"] != F.col("item_id")), 1, k)
    return named.join(lists, "name").select("item_id", "id_section", F.posexplode(others).alias("rank", "m")).select(
        "item_id", "rank", "m.match_id", "m.score", (F.col("m.match_section") == F.col("id_section")).alias("same_section"))
