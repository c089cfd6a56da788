"""A Merkle manifest of a dataset: one root for all rows, and for each row a witness that leads from it to the root.

Each group's rows are numbered in order and appended to a hash tree, block by
block. A block keeps its open subtrees, at most one of each height, and every
row under them with the witness it has so far. When a subtree gets its
sibling, the rows of both take the other's digest into their witnesses. The
blocks' roots are appended to the next tree in the same way, and at last the
groups' roots, so no task sees more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# The way up from a node: for each height where its sibling stands (l or r, - if there is none) and the siblings' digests, 32 bytes each.
NO_SIBLING = "00" * 32
WITNESS = "struct<steps:string,siblings:binary>"


def digest_of(*parts: Column) -> Column:
    """SHA-256 of the parts end to end, as lower-case hex text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(columns: Sequence[str]) -> Column:
    """The digest of a row's values, each as its length in bytes, a colon and its text; null is a dash."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return digest_of(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


class Subtree:
    """A complete subtree: its digest and the rows under it."""

    def __init__(self, digest: str, rows: range):
        self.digest, self.rows = digest, rows


class Block:
    """Digests appended one by one, in order, each with the witness that it has so far."""

    def __init__(self) -> None:
        self.open: list[Subtree | None] = []  # at most one subtree of each height waits for its sibling
        self.steps: list[bytearray] = []
        self.siblings: list[bytearray] = []

    def append(self, digest: str) -> None:
        new = Subtree(digest, range(len(self.steps), len(self.steps) + 1))
        self.steps.append(bytearray())
        self.siblings.append(bytearray())
        self._settle(new, 0)

    def _extend(self, rows: range, step: bytes, sibling: str) -> None:
        digest = bytes.fromhex(sibling)
        for row in rows:
            self.steps[row] += step
            self.siblings[row] += digest

    def _settle(self, new: Subtree, height: int) -> None:
        while height < len(self.open) and (left := self.open[height]):
            self._extend(left.rows, b"r", new.digest)
            self._extend(new.rows, b"l", left.digest)
            self.open[height] = None
            new = Subtree(_hash(left.digest + new.digest), range(left.rows.start, new.rows.stop))
            height += 1
        self.open += [None] * (height + 1 - len(self.open))
        self.open[height] = new

    def close(self, levels: int) -> str:
        """The block's root, `levels` above its rows: subtrees still alone at their height are hashed by themselves."""
        for height in range(levels):
            alone = self.open[height] if height < len(self.open) else None
            if alone:
                self.open[height] = None
                self._extend(alone.rows, b"-", NO_SIBLING)
                self._settle(Subtree(_hash(alone.digest), alone.rows), height + 1)
        return self.open[levels].digest


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def numbered(rows: DataFrame, group: str, order: Sequence[str], purpose: str) -> DataFrame:
    """`rows` with `at`, their number from 0 within their group in the given order, and `n`, the group's size.

    Rows are dealt to tasks by ranges, numbered within each range, and moved
    on by the sizes of the ranges before, so no group has to fit in one task.
    """
    dealt = stored(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), purpose)
    parts = dealt.groupBy(F.col(group).alias("g"), F.col("part").alias("p")).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("g").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("g", "p", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"), F.sum("rows").over(Window.partitionBy("g")).alias("n"))
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    joined = dealt.withColumn("inside", inside).join(parts, F.col(group).eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return joined.select(*rows.columns, (F.col("start") + F.col("inside")).alias("at"), "n")


def _append_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """`nodes` (group, at, n, digest and any others) with the root of their block and the `witness` that leads to it."""

    def append(table: pa.Table) -> pa.Table:
        table = table.drop_columns("block").sort_by("at")
        block = Block()
        for digest in table["digest"].to_pylist():
            block.append(digest.hex())
        root = block.close(min(height, (table["n"][0].as_py() - 1).bit_length()))
        columns = [pa.array([s.decode() for s in block.steps], pa.string()), pa.array(map(bytes, block.siblings), pa.binary())]
        witness = pa.StructArray.from_arrays(columns, ["steps", "siblings"])
        return table.append_column("witness", witness).append_column("root", pa.array([bytes.fromhex(root)] * len(table), pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return nodes.withColumn("block", F.shiftright("at", height)).groupBy("group", "block").applyInArrow(append, f"{fields}, witness {WITNESS}, root binary")


def _joined(lower: Column, upper: Column) -> Column:
    """The way up to a node followed by the way up from there."""
    return F.struct(*[F.concat(lower[part], upper[part]).alias(part) for part in ("steps", "siblings")])


def witnesses(nodes: DataFrame, purpose: str, height: int) -> DataFrame:
    """Numbered nodes (group, at, n, digest and any others) with `witness` and `root`, one root for each group.

    A task appends at most 2**height digests at a time.
    """
    done, largest = [], nodes.agg(F.max("n")).first()[0] or 0
    while True:
        done.append(stored(_append_blocks(nodes, height), purpose))
        if largest <= 1 << height:
            break
        # Blocks' roots are the next tree's leaves; a group that is already one block goes through it unchanged.
        firsts = done[-1].where(F.col("at") % (1 << height) == 0)
        nodes = firsts.select("group", F.shiftright("at", height).alias("at"), F.ceil(F.col("n") / (1 << height)).alias("n"), F.col("root").alias("digest"))
        largest = -(-largest // (1 << height))

    def extend(upper: DataFrame, lower: DataFrame) -> DataFrame:
        """Rows of the lower tree with their blocks' witnesses added to their own."""
        above = upper.select(F.col("group").alias("g"), F.col("at").alias("block"), F.col("witness").alias("further"), F.col("root").alias("top"))
        joined = lower.join(above, lower["group"].eqNullSafe(F.col("g")) & (F.shiftright("at", height) == F.col("block")))
        return joined.withColumns({"witness": _joined(F.col("witness"), F.col("further")), "root": F.col("top")}).select(lower.columns)

    return reduce(extend, reversed(done))


def _copies(group: str, id_column: str, digest: str) -> Column:
    """What tells apart rows of one group and id: their number from 1 in the order of their digests."""
    return F.row_number().over(Window.partitionBy(group, id_column).orderBy(digest))


def build_manifest(
    docs: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang", id_column: str = "doc_id", block_levels: int = 10,
) -> DataFrame:
    """The manifest of `docs`: one row each with the group, the id, `copy`, `leaf`, `subroot`, `root` and `witness`.

    `leaf` is the digest of the row's `columns`. In each group leaves stand in
    order of their ids, null first, and every two neighbours are hashed
    together until one digest is left, the `subroot`; a last one alone is
    hashed by itself. Subroots in order of their groups, null first, lead to
    the `root` in the same way. `witness` holds the siblings on the way from
    the leaf to the root; `siblings` lists them.

    Rows with the same group and id follow each other in the order of their
    digests and are numbered by `copy`. Other columns have no part in the
    digests. An empty table has an empty manifest. Tasks append blocks of
    2**block_levels digests; the result does not depend on it.
    """
    leaves = docs.select(F.col(group).alias("group"), F.col(id_column).alias("id"), F.unhex(row_digest(columns)).alias("digest"))
    leaves = numbered(stored(leaves, "leaves"), "group", ["id", "digest"], "leaf_ranges").withColumn("copy", _copies("group", "id", "digest"))
    trees = witnesses(stored(leaves, "numbered_leaves"), "leaf_witnesses", block_levels)

    subroots = trees.where("at = 0").select(F.lit(0).alias("group"), F.col("group").alias("of"), F.col("root").alias("digest"))
    subroots = stored(numbered(stored(subroots, "subroots"), "group", ["of"], "subroot_ranges"), "numbered_subroots")
    tops = witnesses(subroots, "subroot_witnesses", block_levels).select("of", F.col("witness").alias("further"), F.col("root").alias("top"))

    joined = trees.join(tops, F.col("group").eqNullSafe(F.col("of")))
    digests = [F.lower(F.hex(c)).alias(name) for name, c in (("leaf", "digest"), ("subroot", "root"), ("root", "top"))]
    return joined.select(F.col("group").alias(group), F.col("id").alias(id_column), "copy", *digests, _joined(F.col("witness"), F.col("further")).alias("witness"))


def siblings(witness: Column) -> Column:
    """The steps of a witness from the bottom up: `side` (l, r, or - for a node alone) and the sibling's `digest` as hex text."""

    def step(i: Column) -> Column:
        digest = F.lower(F.hex(F.substring(witness["siblings"], 32 * i + 1, F.lit(32))))
        return F.struct(F.substring(witness["steps"], i + 1, F.lit(1)).alias("side"), digest.alias("digest"))

    heights = F.filter(F.sequence(F.lit(0), F.length(witness["steps"])), lambda i: i < F.length(witness["steps"]))
    return F.transform(heights, step)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""

    def up(node: Column, step: Column) -> Column:
        return digest_of(F.when(step["side"] == "l", F.concat(step["digest"], node)).when(step["side"] == "r", F.concat(node, step["digest"])).otherwise(node))

    return F.aggregate(siblings(witness), leaf, up)


def proof_digest(witness: Column) -> Column:
    """One digest over all siblings of a witness, from the leaf's to the root's."""
    there = F.filter(siblings(witness), lambda step: step["side"] != "-")
    return digest_of(F.array_join(F.transform(there, lambda step: step["digest"]), ""))


def verify(docs: DataFrame, manifest: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """The manifest's rows with `folded_root`, to which the documents as they are now lead, and `verified`: whether that is the root.

    Rows are found by group and id; several of one group and id are matched
    in the order of their digests. A row that is gone from `docs` has a null
    `folded_root` and is not verified; rows that are new there are left out.
    """
    now = docs.select(F.col(group).alias("g"), F.col(id_column).alias("i"), row_digest(columns).alias("now"))
    now = now.withColumn("c", _copies("g", "i", "now"))
    same = F.col(group).eqNullSafe(F.col("g")) & F.col(id_column).eqNullSafe(F.col("i")) & (F.col("copy") == F.col("c"))
    # The documents' digests are the narrow side; the witnesses need no sorting.
    folded = manifest.join(now.hint("shuffle_hash"), same, "left").withColumn("folded_root", fold(F.col("now"), F.col("witness")))
    return folded.select(*manifest.columns, "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
