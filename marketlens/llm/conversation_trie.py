"""Prefix trie of conversations that share their beginnings, as when one is forked from another.

A fork consists of the first turns of another conversation and its own turns
after them.  Its texts are never put together.  Every sequence of turns has a
fingerprint in a monoid: that of two sequences one after the other follows
from their fingerprints and lengths alone.  So the fingerprint of every prefix
of a fork is that of the other conversation's head combined with the running
product of its own turns, for which one number per turn is enough.

Prefixes with one fingerprint are one node of the trie.  That they are equal
is verified: all must end with the same stored turn and agree on the prefix
before it, which by induction holds for all their turns.

Sums over subtrees follow paths: each node belongs to its smallest member, so
a member's nodes form one path down to its end, and whole paths are added to
the node that they branch off from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import staged

MOST_SHARED = 64  # turns that a fork can take over; those are kept in one row per conversation

# A fingerprint is the sum of (digest of turn i) * BASE**i modulo a prime, for four bases.
PRIME = 2**31 - 1
BASES = (1_103_515_245, 1_597_334_677, 741_103_597, 1_812_433_253)
DIGITS, DIGIT_BITS = 5, 6  # powers are looked up by digits of the exponent, which may have 30 bits

IDS_PER_CHUNK = 1 << 16


def power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime."""
    result = F.lit(1).cast("long")
    for digit in range(DIGITS):
        table = F.lit([pow(base, i << DIGIT_BITS * digit, PRIME) for i in range(1 << DIGIT_BITS)]).cast("array<long>")
        at = F.shiftright(exponent, DIGIT_BITS * digit).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
        result = result * F.get(table, at) % PRIME
    return result


def running_products(turns: DataFrame) -> DataFrame:
    """``(conv_id, at, turn, chars, product)`` per turn; ``product`` is the fingerprint of all turns up to it.

    ``at`` counts from 1 in order of ``turn``, null first, then role and text;
    ``turn`` is a digest of role and text, by which stored turns are compared.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    known = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    numbered = known.select("conv_id", F.row_number().over(order).alias("at"), digest.alias("turn"), F.length("text").alias("chars"))
    value = [F.conv(F.substring("turn", 8 * i + 1, 8), 16, 10).cast("long") % PRIME * power(b, F.col("at")) % PRIME for i, b in enumerate(BASES)]
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return numbered.withColumns({f"v{i}": v for i, v in enumerate(value)}).select(
        "conv_id", "at", F.unhex("turn").alias("turn"), "chars", F.array(*[F.sum(f"v{i}").over(so_far) % PRIME for i in range(len(BASES))]).alias("product"))


def combined(head: Column, product: Column, skipped: Column, shift: Column) -> Column:
    """The fingerprint of ``head`` and, after it, of the turns between ``skipped`` and ``product``, moved ``shift`` turns forward."""
    return F.array(*[
        (F.get(head, F.lit(i)) + F.pmod(F.get(product, F.lit(i)) - F.get(skipped, F.lit(i)), F.lit(PRIME))
         * F.get(F.lit([pow(b, -s, PRIME) for s in range(MOST_SHARED + 1)]).cast("array<long>"), shift.cast("int"))) % PRIME
        for i, b in enumerate(BASES)])


def prefixes(turns: DataFrame, forks: DataFrame | None) -> DataFrame:
    """``(conv_id, depth, print, before, turn, chars, ends)`` for every conversation and number of first turns.

    ``print`` and ``before`` are the fingerprints of these turns and of all
    but the last, ``ends`` says that the conversation has no more.
    """
    own = staged(running_products(turns), "turn-products")
    nothing = F.array(*[F.lit(0).cast("long")] * len(BASES))
    first = F.struct("at", "product", "turn", "chars")
    heads = own.groupBy("conv_id").agg(F.max("at").alias("n"), F.sort_array(F.collect_list(F.when(F.col("at") <= MOST_SHARED, first))).alias("first"))
    if forks is None:
        forks = heads.select("conv_id", F.col("conv_id").alias("of"), F.lit(0).alias("shared"))
    others = heads.select(F.col("conv_id").alias("of"), F.col("first").alias("theirs"))
    checked = F.when(F.col("shared") <= MOST_SHARED, F.col("shared")).otherwise(
        F.raise_error(F.lit(f"a fork can share {MOST_SHARED} turns at most")).cast("int"))
    plan = heads.join(forks.select("conv_id", "of", checked.alias("shared")), "conv_id", "left").join(others, "of", "left")
    shared = F.coalesce("shared", F.lit(0))
    head = F.slice(F.coalesce("theirs", F.array().cast(heads.schema["first"].dataType)), F.lit(1), shared)

    def product_at(entries: Column, n: Column) -> Column:
        return F.coalesce(F.get(entries, n - 1)["product"], nothing)

    plan = plan.select("conv_id", "n", shared.alias("shared"), head.alias("head"), "first").select(
        "conv_id", "head", "shared", F.size("head").alias("taken"), product_at(F.col("head"), F.size("head")).alias("head_product"),
        product_at(F.col("first"), F.least("shared", "n")).alias("skipped"),
        (F.size("head") + F.greatest(F.col("n") - F.col("shared"), F.lit(0))).alias("total"))
    plan = staged(plan, "conversation-plans")
    from_head = plan.select("conv_id", "total", "head", F.posexplode("head").alias("i", "e")).select(
        "conv_id", F.col("e.at").alias("depth"), F.col("e.product").alias("print"), product_at(F.col("head"), F.col("i")).alias("before"),
        F.col("e.turn").alias("turn"), F.col("e.chars").alias("chars"), (F.col("e.at") == F.col("total")).alias("ends"))
    root = plan.select("conv_id", F.lit(0).alias("depth"), nothing.alias("print"), F.lit(None).cast("array<long>").alias("before"),
                       F.lit(b"").alias("turn"), F.lit(0).alias("chars"), (F.col("total") == 0).alias("ends"))
    last = own.withColumn("previous", F.coalesce(F.lag("product").over(Window.partitionBy("conv_id").orderBy("at")), nothing))
    after = last.join(plan.drop("head"), "conv_id").where(F.col("at") > F.col("shared"))
    shift = F.col("shared") - F.col("taken")
    depth = F.col("at") - shift
    from_own = after.select(
        "conv_id", depth.alias("depth"), combined(F.col("head_product"), F.col("product"), F.col("skipped"), shift).alias("print"),
        combined(F.col("head_product"), F.col("previous"), F.col("skipped"), shift).alias("before"), "turn", "chars", (depth == F.col("total")).alias("ends"))
    return root.unionByName(from_head).unionByName(from_own)


def digests_of_ids(ends: DataFrame) -> DataFrame:
    """``(depth, print, ends_sha256)``: the SHA-256 of each node's ids, ascending and joined by commas.

    Ids are joined in bounded chunks by all tasks; a node's chunks then pass
    one task in order, which keeps no more than the state of the digest.
    """
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK)
    chunks = ends.groupBy("depth", "print", chunk.alias("chunk")).agg(F.sort_array(F.collect_list("conv_id")).cast("array<string>").alias("ids"))
    in_order = chunks.select("depth", "print", "chunk", F.array_join("ids", ",").alias("ids")).repartition("depth", "print").sortWithinPartitions(
        "depth", "print", "chunk")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        names = ["depth", "print", "ends_sha256"]
        types = [pa.int32(), pa.list_(pa.int64()), pa.string()]

        def finished(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if (row["depth"], row["print"]) != node:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = (row["depth"], row["print"]), hashlib.sha256(row["ids"].encode())
                else:
                    state.update(b"," + row["ids"].encode())
            yield finished(done)
        if state:
            yield finished([(*node, state.hexdigest())])

    return in_order.mapInArrow(digest, "depth int, print array<long>, ends_sha256 string")


def branch_sums(nodes: DataFrame) -> DataFrame:
    """``(conv_id, depth, leaves, saved)``: what all paths that branch off below a node, directly or not, add to it.

    Each round moves the sums one path up; there are as many as branches lie within each other.
    """
    top = F.min(F.struct("depth", "parent_conv_id"))
    paths = staged(nodes.groupBy("conv_id").agg(top.alias("top"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")).where(
        "top.parent_conv_id is not null").select("conv_id", F.col("top.parent_conv_id").alias("up"), (F.col("top.depth") - 1).alias("at"), "leaves", "saved"),
        "trie-paths")
    added, rising = None, paths
    while added is None or not rising.isEmpty():
        level = staged(rising.groupBy(F.col("up").alias("conv_id"), F.col("at").alias("depth")).agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie-branches")
        added = level if added is None else added.unionByName(level)
        rising = level.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).join(
            paths.select("conv_id", "up", "at"), "conv_id")
    return added.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def prefix_trie(turns: DataFrame, forks: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts are
    empty, rows without id are left out, and repeated rows are turns of their
    own.  ``forks`` has one row ``(conv_id, of, shared)`` for each conversation
    that begins with the first ``shared`` turns (more than
    ``MOST_SHARED`` is an error) of another; its own first ``shared`` turns don't count then.  If the other is
    shorter or missing, the own ones follow what there is.

    Returns ``conv_id`` (the smallest member), ``depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens`` (characters of repeated turns in the
    subtree) and ``ends_sha256`` (of the ids that end here).  An empty table
    gives an empty trie.
    """
    members = staged(prefixes(turns, forks), "conversation-prefixes")
    same = (F.min("turn") == F.max("turn")) & F.min("before").eqNullSafe(F.max("before"))
    nodes = staged(members.groupBy("depth", "print").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.min("before").alias("before"),
        F.when(same, True).otherwise(F.raise_error(F.lit("two different turn sequences have one fingerprint"))).alias("verified")).where("verified"),
        "trie-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("print")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    placed = staged(nodes.join(children, ["depth", "print"], "left").join(parents, ["depth", "before"], "left").join(
        digests_of_ids(members.where("ends")), ["depth", "print"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "trie-nodes")
    branches = branch_sums(placed).withColumnsRenamed({"leaves": "more_leaves", "saved": "more_saved"})
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)

    def subtree(own: str, more: str) -> Column:
        return F.sum(F.col(own) + F.coalesce(more, F.lit(0))).over(below).cast("long")

    return placed.join(branches, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        subtree("leaf", "more_leaves").alias("n_leaves"), subtree("saved", "more_saved").alias("saved_tokens"), "ends_sha256")
