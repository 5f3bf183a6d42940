"""Merkle trees over a table: a digest per group of rows, one for the whole table, and a proof for every row.

Rows of a group are its leaves, in the order of their ids.  Every ``fanout`` consecutive
nodes become one parent, until a single node is left: the group's digest.  The groups'
digests, in the order of the groups, are the leaves of one more tree, whose top is the
digest of the table.

A level is one grouping: conditional aggregates spread the children of a parent into
``fanout`` slot columns.  The slots joined hash to the parent, and a child's siblings are
the slots but its own.  Proofs are handed down from the top, one join per level with the
level's parents, so that all levels together move fewer rows than the table has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.numbering import number_rows
from basketflow.session import materialize


def row_digest(values: list[Column]) -> Column:
    """SHA-256 in hex of all values in turn: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The top digest that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _alone() -> Column:
    """Whether a parent's only child is the only node of its level, which is the top already."""
    return (F.col("pos") == 0) & F.col("slot1").isNull()


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents (``tree, pos, slot0, ...``) above ``tree, pos, node``, and each tree's top node.

    The number of levels follows from the widest tree; narrower ones hand their top upwards unchanged.
    """
    widest = (nodes.agg(F.max("pos")).first()[0] or 0) + 1
    levels = []
    while not levels or widest > 1:
        slots = [F.max(F.when(F.col("pos") % fanout == i, F.col("node"))).alias(f"slot{i}") for i in range(fanout)]
        parents = materialize(nodes.groupBy("tree", F.expr(f"pos div {fanout}").alias("pos")).agg(*slots))
        levels.append(parents)
        joined = F.concat(*[F.coalesce(F.col(f"slot{i}.digest"), F.lit("")) for i in range(fanout)])
        digest = F.when(_alone(), F.col("slot0.digest")).otherwise(F.sha2(joined, 256))
        nodes = parents.select("tree", "pos", F.struct(digest.alias("digest")).alias("node"))
        widest = -(-widest // fanout)
    return levels, nodes


def _hand_down(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The first level's nodes with their ``path``; other columns of ``tops`` (``tree, pos, path``) go along."""
    for parents in reversed(levels):
        carried = [c for c in tops.columns if c not in ("tree", "pos", "path")]

        def digests(slots) -> Column:
            return F.concat(F.lit(""), *[F.coalesce(F.col(f"slot{i}.digest"), F.lit("")) for i in slots])

        children = [F.struct((F.col("pos") * fanout + i).alias("pos"), F.col(f"slot{i}").alias("node"), F.struct(
            digests(range(i)).alias("left"), digests(range(i + 1, fanout)).alias("right")).alias("beside"))
            for i in range(fanout)]
        tops = (parents.join(tops, ["tree", "pos"])
                .select("tree", *carried, "path", _alone().alias("alone"), F.explode(F.array(*children)).alias("child"))
                .where("child.node is not null")
                .select("tree", "child.pos", *carried, "child.node",
                        F.when(F.col("alone"), F.col("path")).otherwise(
                            F.concat(F.array("child.beside"), "path")).alias("path")))
        if parents is not levels[0]:
            tops = tops.drop("node")
    return tops


def row_proofs(rows: DataFrame, columns: list[str], group_col: str, id_col: str,
               found: dict[str, str] | None = None, fanout: int = 3) -> DataFrame:
    """One row per row of ``rows``: ``id_col, leaf, found_leaf, subroot, root, path``.

    ``leaf`` is the :func:`row_digest` of ``columns``, ``subroot`` the digest of the row's group and
    ``root`` that of the table.  ``path`` holds, from the leaf upwards, the siblings to the ``left`` and
    ``right`` as joined digests; :func:`fold` leads from a leaf to the root.

    To audit a copy of the table, put its values next to the originals and name them in ``found``
    (original column to the copy's column): ``found_leaf`` is the digest of the copy's row, and folds
    to ``root`` only if nothing in it changed.

    A null group is a group of its own and comes first, as null ids do.  Rows of equal id stand in the
    order of their digests, so repeated rows are leaves of their own.  An empty table gives no rows.
    """
    def digest(names: list[str]) -> Column:
        return row_digest([rows[n] for n in names])

    group = rows[group_col].cast("string")
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),  # the order of the groups, null first
        rows[id_col].alias("id"), digest(columns).alias("digest"),
        digest([(found or {}).get(c, c) for c in columns]).alias("found") if found else F.lit(None).cast("string").alias("found"))
    numbered = number_rows(leaves, ["id", "digest"], ["tree"])
    levels, tops = _climb(numbered.select("tree", F.col("_pos").alias("pos"), F.struct("digest", "found", "id").alias("node")), fanout)
    groups = number_rows(tops.select(F.col("tree").alias("name"), F.col("node.digest").alias("digest")), ["name"])
    upper, top = _climb(groups.select(F.lit("").alias("tree"), F.col("_pos").alias("pos"), F.struct("digest", "name").alias("node")),
                        fanout)
    none = F.array().cast("array<struct<left:string,right:string>>")
    subroots = _hand_down(upper, top.select("tree", "pos", F.col("node.digest").alias("root"), none.alias("path")), fanout)
    proven = _hand_down(levels, subroots.select(F.col("node.name").alias("tree"), F.lit(0).cast("long").alias("pos"), "root",
                                                F.col("node.digest").alias("subroot"), "path"), fanout)
    return proven.select(F.col("node.id").alias(id_col), F.col("node.digest").alias("leaf"),
                         F.coalesce("node.found", "node.digest").alias("found_leaf"), "subroot", "root", "path")
