"""Near-duplicate embeddings of one label: small-world graphs per shard, exact cosines, components.

Equal vectors are compared once.  The distinct vectors of a label are dealt to
shards of bounded size; a task indexes one shard and answers the vectors of all the
label's shards.  Before each block of queries is answered, whether from the shard
itself or from others, the search is audited against brute force on a sample of the
block and its beam widened until the audit passes; if the widest beam fails too, the
shard's vectors are all compared.  Links found are checked in double precision.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.small_world import SmallWorld
from basketflow.session import materialize, ship_package

SHARD_ROWS = 20_000
_AUDIT_QUERIES = 256  # queries with links that an audit asks for
_WIDEST_BEAM = 192    # wider searches take longer than comparing all vectors of a shard
_BLOCK = 256          # queries compared with all vectors of a shard at once
_SLACK = 1e-4  # single-precision searches look this much further down
_OUT = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("peers", pa.list_(pa.int64()))])


class Shard:
    """Index over one shard, with the links among its own vectors joined into groups as they are found."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray, least: float, recall: float):
        self.nodes, self.copies, self.least, self.recall = nodes, copies, least, recall
        self.exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.unit = self.exact.astype(np.float32)
        self.graph, self.parent = SmallWorld(self.unit), np.arange(len(nodes))
        self.beam = min(24, len(nodes))  # 0: compare all vectors

    def compared(self, queries: np.ndarray, least: float) -> Iterator[np.ndarray]:
        """Rows with a cosine of at least ``least`` for each query, by brute force."""
        for a in range(0, len(queries), _BLOCK):
            yield from map(np.flatnonzero, queries[a:a + _BLOCK] @ self.unit.T >= least)

    def audit(self, queries: np.ndarray, own: np.ndarray) -> None:
        """Widen the beam until the search finds the asked share of the links of these queries.

        The share is the mean over a sample of queries that have links; a query's match with
        itself, in row ``own``, is none.  Queries are drawn until enough of them have links.
        """
        if not self.beam:
            return
        order = np.random.default_rng(5).permutation(len(queries))
        asked, links = [], []
        for query, rows in zip(order, self.compared(queries[order], self.least), strict=True):
            rows = rows[rows != own[query]]
            if len(rows):
                asked.append(query)
                links.append(rows)
            if len(asked) == _AUDIT_QUERIES:
                break
        while asked and self.beam:
            found = self.graph.within(queries[asked], self.least - _SLACK, self.beam)
            if np.mean([np.isin(r, f).mean() for r, f in zip(links, found, strict=True)]) >= self.recall:
                break
            self.beam = 2 * self.beam if 2 * self.beam <= min(_WIDEST_BEAM, len(self.unit)) else 0
            logging.getLogger(__name__).info("beam widened to %d", self.beam or len(self.unit))

    def roots(self, rows: np.ndarray) -> np.ndarray:
        """The distinct groups of some rows."""
        at = self.parent[rows]
        while (self.parent[at] != at).any():
            at = self.parent[at]
        self.parent[rows] = at
        return np.unique(at)

    def answer(self, nodes: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """Links of each query into this shard: their number, copies included, and one vector of each group met."""
        exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = exact.astype(np.float32)
        own = dict(zip(self.nodes.tolist(), range(len(self.nodes)), strict=True))
        self.audit(unit, np.array([own.get(n, -1) for n in nodes.tolist()]))
        least = self.least - _SLACK
        found = self.graph.within(unit, least, self.beam) if self.beam else self.compared(unit, least)
        links, peers = [], []
        for node, vector, rows in zip(nodes.tolist(), exact, found, strict=True):
            rows = rows[self.exact[rows] @ vector >= self.least]
            rows = rows[self.nodes[rows] != node]
            links.append(int(self.copies[rows].sum()))
            groups = self.roots(np.append(rows, own[node]) if node in own else rows) if len(rows) else rows
            if node in own and len(groups):
                self.parent[groups] = groups[0]
            peers.append(self.nodes[groups].tolist())
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links, pa.int64()),
                                           pa.array(peers, pa.list_(pa.int64()))], schema=_OUT)


def near_vectors(embeddings: DataFrame, least: float = 0.93, recall: float = 0.99, shard_rows: int = SHARD_ROWS,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors link if their labels are equal and their cosine is at least ``least``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    id reachable and ``kept`` marks the row that has it.  Rows with a null label and
    vectors that are null, empty, zero or hold null or non-finite parts link with
    nothing; so do vectors of different lengths.  Repeated rows count as copies.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vector = F.col(vector_col).cast("array<double>")
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), vector.alias("vector"))
    usable = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = rows.where("usable").groupBy("label", "vector").agg(F.count("*").alias("copies"),
                                                                  F.min("vec_id").alias("least_id"))
    # The node number is fixed by the checkpoint.
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    kind = [F.col("label"), F.size("vector").alias("width")]
    shards = distinct.groupBy(*kind).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    asked = (distinct.withColumn("width", F.size("vector")).join(F.broadcast(shards), ["label", "width"])
             .withColumn("home", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .select(F.xxhash64("label", "width", "shard").alias("place"), (F.col("home") != F.col("shard")).alias("guest"),
                     "node", "copies", "vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, shard = None, [], None

        def start() -> Iterator[pa.RecordBatch]:
            nonlocal shard
            nodes, copies, vectors = (np.concatenate([h[i] for h in held]) for i in range(3))
            shard = Shard(nodes, copies, vectors, least, recall)
            for a in range(0, len(nodes), 4096):
                yield shard.answer(nodes[a:a + 4096], vectors[a:a + 4096])

        for batch in batches:
            places, guests = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(places) != 0) | (np.diff(guests.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(places)], strict=True):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                values = (part.column(2).to_numpy(), part.column(3).to_numpy(),
                          part.column(4).flatten().to_numpy().reshape(b - a, -1))
                if places[a] != place:
                    if held and shard is None:
                        yield from start()
                    place, held, shard = places[a], [], None
                if not guests[a]:
                    held.append(values)
                elif held:
                    if shard is None:
                        yield from start()
                    yield shard.answer(values[0], values[2])
        if held and shard is None:
            yield from start()

    found = materialize(asked.repartition("place").sortWithinPartitions("place", "guest", "node").mapInArrow(
        search, "node long, links long, peers array<long>"))
    groups = connected_components(found.select("node", F.explode("peers").alias("peer")))
    groups = distinct.select("node", "label", "vector", "copies", "least_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least_ids = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = groups.join(least_ids, "component").join(links, "node").select(
        "label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable"))
    return rows.join(result, ["label", "vector", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))
