"""How far the sources of a corpus differ in their words, language by language.

Every source of a language, and the language as a whole, gives each kept term a smoothed
share of its words.  Two sources lie as far apart as these shares differ, summed over all kept
terms; the terms that set a source apart are those it uses more than its language does.
All shares are whole numbers (parts in ``SCALE``), so results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.term_counts import count_terms
from basketflow.session import materialize, ship_package

SCALE = 1_000_000_000
SMOOTHING = 5
_CELLS = 4_000_000  # shares compared at once in a task


def _share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms))``, exact for counts of any size."""
    part = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", part, (total + terms * SMOOTHING).cast("decimal(20,0)")) + 1


def _distances(shares: DataFrame) -> DataFrame:
    """``lang, a, b, value``: sums over all rows ``lang, shares`` of the difference between places ``a`` and ``b``."""
    ship_package(shares.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.column(1).filter(pa.array(langs.indices.to_numpy() == number))
                table = rows.flatten().to_numpy().reshape(len(rows), -1)
                total = sums.setdefault(lang, np.zeros((table.shape[1],) * 2, np.int64))
                step = max(1, _CELLS // table.shape[1])
                for at in range(0, len(table), step):
                    part = table[at:at + step]
                    for a in range(table.shape[1]):
                        total[a] += np.abs(part - part[:, a:a + 1]).sum(axis=0)
        for lang, total in sums.items():
            for a in range(len(total)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(total)), pa.array([a] * len(total), pa.int32()),
                     pa.array(range(len(total)), pa.int32()), pa.array(total[a])], ["lang", "a", "b", "value"])

    return shares.select("lang", "shares").mapInArrow(add_up, "lang string, a int, b int, value long").groupBy(
        "lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, least_docs: int = 30, top_terms: int = 50, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets every source of a language apart.

    Part ``pair`` lists all other sources of the language by their distance; part ``term`` the
    ``top_terms`` terms whose share exceeds the language's most.  Ranks start at 1, greatest value
    first, ties by item.  A language keeps the terms that at least ``least_docs`` of its documents hold.

    Null texts, languages and sources count as ``''``.  A source without a term still has its distances,
    a language without a kept term has distances of 0, a language with one source has no pairs, and an
    empty table gives no rows.  Repeated rows count separately.
    """
    lang, source = (F.coalesce(documents[c].cast("string"), F.lit("")) for c in (lang_col, source_col))
    texts = documents.select(lang.alias("lang"), source.alias("source"), documents[text_col].alias("text"))
    counts = materialize(count_terms(texts, ["lang", "source"]))
    by_source = F.map_from_entries(F.collect_list(F.struct("source", "n")))  # one entry per source of the language
    kept = materialize(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                                                          by_source.alias("counts")).where(F.col("docs") >= least_docs))
    used = kept.select("lang", "term", "lang_n", F.explode("counts").alias("source", "n"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    langs = materialize(groups.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("lang_total")).join(terms, "lang", "left"))

    shares = F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["total"],
                                                     F.col("terms")))
    apart = _distances(kept.join(langs, "lang").select("lang", shares.alias("shares")))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("a", "own"))
             .select("lang", "a", F.col("own.source").alias("source"), F.posexplode("sources").alias("b", "other"))
             .where("a != b").join(apart, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))
    own = langs.select("lang", "lang_total", "terms", F.explode("sources").alias("s")).select(
        "lang", "lang_total", "terms", "s.source", "s.total")
    more = _share(F.col("n"), F.col("total"), F.col("terms")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    typical = used.join(own, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))
