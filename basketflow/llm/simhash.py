"""SimHash near-duplicates: every pair of fingerprints within two bits, found by covering masks.

A text's fingerprint takes the majority of each bit over the hashes of its word
shingles.  To find all fingerprints that differ in at most ``r`` bits, each bit
position gets a non-zero code of ``r + 1`` bits, and for each of the ``2^(r+1) - 1``
non-zero selectors a mask keeps the positions whose code has even overlap with it.
The codes of up to ``r`` differing positions leave some selector orthogonal to them
all, so at least one mask hides every difference: the pair shares a bucket for certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.session import materialize, ship_package

#: Buckets up to this size compare their members; larger ones link through neighbouring fingerprints.
SMALL_BUCKET = 64


def shingle_fingerprint(text: str | None, words: int) -> int:
    """Majority fingerprint of the XXH64 hashes (seed 42) of the text's word shingles, unsigned."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII letters and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(words, len(found)) - 1:]
    ones, many = np.zeros(64, np.int64), len(ends)
    for at in range(0, many, 65536):  # very long texts in blocks
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at:at + 65536],
                                                                               ends[at:at + 65536])), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > many, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_hash, bits``: each row's fingerprint as a signed 64-bit integer (null or blank text: 0)."""
    ship_package(documents.sparkSession)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([shingle_fingerprint(t.as_py(), words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits.view(np.int64))],
                                             ["doc_id", "text_hash", "bits"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                            F.col(text_col).alias("text")).mapInArrow(per_batch, "doc_id long, text_hash long, bits long")


def covering_masks(distance: int) -> list[int]:
    """Masks of 64 bits of which at least one hides any ``distance`` positions (signed)."""
    selectors = range(1, 2 ** (distance + 1))
    codes = [1 + i % len(selectors) for i in range(64)]
    masks = [sum(1 << i for i, code in enumerate(codes) if (code & s).bit_count() % 2 == 0) for s in selectors]
    return [m - (m >> 63 << 64) for m in masks]


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join all values of ``bits`` within ``distance`` (0 to 2) bits of each other.

    Small buckets compare pairs.  In a large bucket each value stands for itself and
    its one-bit neighbours; two values are within two bits exactly if they share one
    of these, and each such group links to its smallest member.  Work stays linear in
    the number of values, and groups hold at most 65 of them.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    masks = F.array(*[F.lit(m) for m in covering_masks(distance)])
    keyed = distinct.select("bits", F.posexplode(masks).alias("mask", "m")).select(
        "bits", "mask", F.col("bits").bitwiseAND(F.col("m")).alias("key"))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    keyed = materialize(keyed.join(sizes, ["mask", "key"]))
    small = keyed.where(F.col("n") <= SMALL_BUCKET)
    other = small.select("mask", "key", F.col("bits").alias("b"))
    pairs = small.withColumnRenamed("bits", "a").join(other, ["mask", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
    large = keyed.where(F.col("n") > SMALL_BUCKET).select("bits").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << 64 if i == 63 else 0)) for i in range(64)])
    if distance < 2:  # one value of a pair is then itself the shared neighbour
        near = large.select("bits", F.explode(flips).alias("f")).select(
            F.col("bits").alias("a"), F.col("bits").bitwiseXOR(F.col("f")).alias("b"))
        return pairs.unionByName(near.join(large.select(F.col("bits").alias("b")), "b").where("a < b").select("a", "b"))
    near = large.select("bits", F.explode(flips).alias("f")).withColumn("z", F.col("bits").bitwiseXOR(F.col("f")))
    stars = near.groupBy("z").agg(F.collect_list("bits").alias("all")).where(F.size("all") > 1)
    stars = stars.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b").distinct()
    return pairs.unionByName(stars)


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits), ``component_id, text_hash, kept``.

    ``component_id`` is the smallest id reachable over links of at most ``distance``
    differing bits, the document included.  Equal texts share a fingerprint and so a
    component; texts without words have fingerprint zero and are linked like any other.
    Rows with a null id keep their fingerprint and join the component of the others
    (null only where no member has an id).  ``kept`` marks one row of each component,
    that of the smallest id, and with it rows equal in id and text.  Only the two named
    columns are read.
    """
    marked = materialize(fingerprints(documents, words, id_col, text_col))
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("least"), F.min(row).alias("one"))
    groups = connected_components(near_links(distinct.select("bits"), distance))
    groups = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"), F.min("one").alias("one"))
    labels = groups.select("bits", "component").join(least, "component")
    return marked.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "text_hash",
        (F.col("one") == row).alias("kept"))


def drop_near_duplicates(documents: DataFrame, words: int = 3, distance: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component of :func:`near_duplicates`, with all its columns."""
    kept = near_duplicates(documents, words, distance, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"))
    keyed = documents.withColumns({"_row_id": F.col(id_col).cast("long"), "_row_hash": F.xxhash64(text_col)})
    return keyed.join(kept, F.col("_row_id").eqNullSafe(F.col("_kept_id")) & (F.col("_row_hash") == F.col("_kept_hash")),
                      "left_semi").dropDuplicates(["_row_id", "_row_hash"]).drop("_row_id", "_row_hash")
