"""A Merkle manifest: one hash for a whole table, and a proof for each row.

Every row is a leaf. The leaves of a group, in the order of their ids, form a tree:
eight consecutive nodes give their parent's hash, until one node is left. The
groups' top hashes, in the order of the groups, form another tree in the same way,
and what is left there is the root. A row together with its proof, the hashes of
the siblings on its way up, gives the root again, unless the row was changed.

A level of the tree is a pivot. Conditional aggregates spread each parent's children
into eight columns, the slots. The slots put together are hashed for the next
level. On the way down, each slot becomes a child again, whose siblings are all
slots but its own. So only the tables of parents are joined, the largest of which
has an eighth of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.common import store_scratch
from claimstar.operators import COPIES, join_spread, number_rows

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = ("tree", "node")


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The hash of a row: each field as ``-`` if null, else its length in bytes, a colon and the value."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _in_trees(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the leaves of each ``tree`` from 0 in ``order``, as ``node``, and add the tree's ``size``."""
    numbered = number_rows(leaves.withColumn(COPIES, F.lit(1)), ["tree", *order], "number", copies=COPIES)
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    placed = join_spread(numbered, trees, "tree", "inner")
    return placed.select("tree", (F.col("number") - F.col("first")).alias("node"), "size", "leaf")


def _slots() -> list[Column]:
    return [F.col(f"slot_{i}") for i in range(FANOUT)]


def _hash_up(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents, lowest first, and the top node of each tree.

    ``leaf`` is a struct with the ``digest`` and whatever else should come back with
    it. A tree that has one node left hands it up unchanged, so all trees reach the
    same height.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, children = [], leaves
    while True:
        of_slot = [F.max(F.when(F.col("node") % FANOUT == i, F.col("leaf"))).alias(f"slot_{i}") for i in range(FANOUT)]
        parents = children.groupBy("tree", F.floor(F.col("node") / FANOUT).alias("node"), "size").agg(*of_slot)
        digest = F.when(F.col("size") == 1, F.col("slot_0.digest")).otherwise(F.sha2(F.concat_ws("", *(s["digest"] for s in _slots())), 256))
        parents = store_scratch(parents.withColumn("digest", digest), "manifest-level")
        levels.append(parents)
        largest = -(-largest // FANOUT)
        nodes = F.ceil(F.col("size") / FANOUT)
        children = parents.select("tree", "node", nodes.alias("size"), F.struct("digest").alias("leaf"))
        if largest <= 1:
            return levels, children.select("tree", "leaf.digest")


def _prove_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``proof``, from the top nodes' own.

    ``tops`` has the ``proof`` of each tree's top and ``above``, the hashes on the way from it to the root, which are handed down.
    """
    above = tops.withColumn("node", F.lit(0).cast("long"))
    for parents in reversed(levels):
        children = []
        for i, slot in enumerate(_slots()):
            beside = [F.concat_ws("", *(s["digest"] for s in side)) for side in (_slots()[:i], _slots()[i + 1 :])]
            own = F.array(F.struct(beside[0].alias("left"), beside[1].alias("right")))
            # A tree's last node has been handed up as it was, without siblings.
            proof = F.when(F.col("size") == 1, F.col("proof")).otherwise(F.concat(own, "proof"))
            children.append(F.struct((F.col("node") * FANOUT + i).alias("node"), slot.alias("leaf"), proof.alias("proof")))
        joined = parents.join(above, list(_NODE)).select("tree", "above", F.explode(F.array(*children)).alias("child"))
        above = joined.select("tree", "above", "child.*").where("leaf is not null")
        lowest = parents is levels[0]
        above = above if lowest else store_scratch(above.drop("leaf"), "manifest-proofs")
    return above


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's hash and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def merkle_manifest(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    group: str = "lang",
    fields: Sequence[str] = FIELDS,
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.

    ``proof`` lists, from the leaf upwards, the hashes to the ``left`` and ``right`` of the
    node. ``received`` maps fields to columns that hold their values in a copy of
    the table; ``folded_root`` is then that of the copy's row, and ``verified`` tells
    whether it is the table's root, that is, whether the row arrived unchanged.

    Nulls in any field differ from empty values; a null group is a group of its
    own, before the others. Rows with the same id are ordered by their hashes, and
    null ids come last. An empty table gives an empty result; a table of one row
    has its hash as the root and an empty proof. Other columns are ignored.
    """
    copy = [F.col((received or {}).get(name, name)) for name in fields]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaf = F.struct(leaf_digest([F.col(name) for name in fields]).alias("digest"), F.col(key).alias("id"), leaf_digest(copy).alias("copy"))
    rows = docs.select(tree.alias("tree"), F.col(key).alias("id"), leaf.alias("leaf"))
    levels, subroots = _hash_up(store_scratch(_in_trees(rows, ["id"]), "manifest-leaves"))

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.struct("digest", F.col("tree").alias("id")).alias("leaf"))
    crown, root = _hash_up(store_scratch(_in_trees(groups, ["id"]), "manifest-groups"))
    none = F.array().cast("array<struct<left:string,right:string>>")
    tops = _prove_down(crown, root.select("tree", none.alias("proof"), F.struct(F.col("digest").alias("root")).alias("above")))
    tops = tops.select(F.col("leaf.id").alias("tree"), "proof", F.struct(F.col("leaf.digest").alias("subroot"), "above.root").alias("above"))
    proven = _prove_down(levels, store_scratch(tops, "manifest-tops"))
    folded = proven.withColumn("folded_root", fold(F.col("leaf.copy"), F.col("proof")))
    return folded.select(
        "leaf.id", F.col("leaf.digest").alias("leaf"), "above.*", "proof", "folded_root", (F.col("folded_root") == F.col("above.root")).alias("verified")
    )


def proof_digest(proof: Column) -> Column:
    """One hash for a whole proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)
