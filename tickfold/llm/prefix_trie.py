"""Conversations as a trie: every opening that conversations share, once.

A conversation is the sequence of its turns' digests; texts are read once and
never shuffled.  All sequences begin in one container under the root.  A
container with too many of them bursts: it is dealt out by the first turn on
which its sequences differ.  So a popular opening is spread over many tasks,
while each container that remains is sorted and swept into nodes at once.

The few nodes above the containers are summed up from one row for each container
and level.  Conversations that are alike from end to end are listed together
before they are dealt out, so a huge group of copies is a few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.functions.joins import bounded_broadcast
from tickfold.llm.frames import quoted, stored

#: A container with more sequences bursts.
CONTAINER = 2000
#: Ids of equal conversations are listed in ranges of this many.
RANGE = 4096
#: Closes every sequence and sorts before any turn.
END = b""
#: Words as the sizes of turns: runs of anything but ASCII white space.
NOT_SPACE = r"[^\x20\x09-\x0D]+"

NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as one row for each conversation: conv_id,
    ``turns``, a digest of each in order, and ``tokens``, the words in each.

    A null turn number comes first; equal numbers are ordered by role, then text.
    Null roles and texts are empty.  Repeated rows are turns of their own.  Rows
    without a conv_id are left out.  A conversation has to fit in one row.
    """
    role, text = F.coalesce(quoted("role"), F.lit("")), F.coalesce(quoted("text"), F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.where(quoted("conv_id").isNotNull()).select(
        quoted("conv_id").cast("long").alias("conv_id"), quoted("turn").alias("turn"), role.alias("role"), text.alias("text"),
        F.struct(digest.alias("digest"), F.regexp_count(text, F.lit(NOT_SPACE)).cast("long").alias("tokens")).alias("what"))
    in_order = lambda *keys: F.sort_array(F.collect_list(F.struct(*keys, "what"))).alias("rows")
    found = stored(rows.groupBy("conv_id").agg(in_order("turn")))
    # Digests can't order turns with the same number; their texts are looked at again.
    tie = F.exists(F.zip_with("rows", F.slice("rows", F.lit(2), F.size("rows")), lambda a, b: a["turn"].eqNullSafe(b["turn"]) & (a["what"] != b["what"])), lambda x: F.coalesce(x, F.lit(False)))
    tied = found.where(tie).select("conv_id")
    if not tied.isEmpty():
        again = rows.join(tied, "conv_id", "left_semi").groupBy("conv_id").agg(in_order("turn", "role", "text"))
        found = found.where(~tie).select("conv_id", F.col("rows.what").alias("what")).unionAll(again.select("conv_id", "rows.what"))
    else:
        found = found.select("conv_id", "rows.what")
    return found.select("conv_id", F.col("what.digest").alias("turns"), F.col("what.tokens").alias("tokens"))


def conversation_trie(conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """The nodes of the trie of ``conversations`` (conv_id, turns, tokens).

    Every conversation is a member of each node on its path, from the root, which
    stands for no turns, on.  A node's ``conv_id`` is its smallest member; with the
    ``depth`` it names the node.  Further columns: ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, itself included), ``saved_tokens`` (words in its subtree that members
    share and so need not be stored again) and ``ends_sha256``, a digest of the ids, in
    rising order, of the conversations that end there.  No conversations, no nodes.
    """
    # Equal conversations, their ids listed by ranges.
    rows = (conversations.groupBy("turns", F.expr(f"conv_id div {RANGE}").alias("range"))
            .agg(F.any_value("tokens").alias("tokens"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
            .select(F.concat("turns", F.array(F.lit(END))).alias("turns"), F.concat("tokens", F.array(F.lit(0).cast("long"))).alias("tokens"), "range",
                    F.size("ids").cast("long").alias("n"), F.array_min("ids").alias("first"), F.array_join("ids", ",").alias("ids")))
    dealt = _dealt(rows, container)
    swept = stored(dealt.repartition(_opening("turns", F.col("at"))).sortWithinPartitions("turns", "range")
                   .drop("range").mapInPandas(_sweep, f"{NODE}, path array<binary>, tokens array<long>"))
    node = [f.split()[0] for f in NODE.split(", ")]
    above = _above(swept.where("path is not null"))
    parents = bounded_broadcast(above.select(F.col("path").alias("parent"), F.col("conv_id").alias("its_conv_id")))
    # The end of a sequence is no node.
    rest = swept.where(F.col("path").isNull() | (F.element_at("path", -1) != F.lit(END)))
    inner = rest.where("path is null").select(node)
    tops = (rest.where("path is not null").unionByName(above.where("depth > 0").select(*node, "path", "tokens")).withColumn("parent", _opening("path", F.size("path") - 1))
            .join(parents, "parent").withColumn("parent_conv_id", F.col("its_conv_id")))
    return inner.unionAll(tops.select(node)).unionAll(above.where("depth = 0").select(node))


def _opening(turns: str, n: Column) -> Column:
    return F.slice(turns, F.lit(1), n)


def _dealt(rows: DataFrame, container: int) -> DataFrame:
    """``rows`` with ``at``: so many of their first turns name their container."""
    open_, done = stored(rows.withColumn("at", F.lit(0))), None
    while True:
        same = F.zip_with("low", "high", lambda a, b: F.coalesce(a == b, F.lit(False)))
        full = (open_.groupBy(_opening("turns", F.col("at")).alias("opening")).agg(F.count("*").alias("size"), F.min("turns").alias("low"), F.max("turns").alias("high"))
                .where((F.col("size") > container) & (F.col("low") != F.col("high"))).select("opening", F.array_position(same, F.lit(False)).cast("int").alias("next")))
        full = stored(full)
        if full.isEmpty():
            return open_ if done is None else done.unionAll(open_)
        found = open_.join(bounded_broadcast(full), _opening("turns", F.col("at")) == F.col("opening"), "left")
        calm = found.where("next is null").select(*open_.columns)
        done = calm if done is None else done.unionAll(calm)
        open_ = stored(found.where("next is not null").withColumn("at", F.col("next")).select(*open_.columns))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the containers, whose rows (turns, tokens, n, first, ids, at) come sorted.

    A container's top node has its ``path`` and the ``tokens`` on it, unless it is the root.
    """
    columns = [f.split()[0] for f in NODE.split(", ")] + ["path", "tokens"]
    nodes: list[dict] = []  # of the container at hand
    stack: list[dict] = []  # from its top to the last sequence's end
    last: list[bytes] = []
    out: list[tuple] = []

    def close() -> None:
        # Children come after their parents.
        for x in reversed(nodes):
            x["leaves"] = x["leaves"] or int(x["turn"] != END)
            x["saved"] += (x["n"] - 1) * x["words"]
            if x["parent"] is not None:
                up = x["parent"]
                up["leaves"] += x["leaves"]
                up["saved"] += x["saved"]
                up["children"] += x["turn"] != END
        for x in nodes:
            if x["turn"] == END and x["parent"] is not None:
                x["parent"]["ends"] = x["ends"]
        for x in nodes:
            if x["turn"] != END or x["parent"] is None:
                out.append((x["first"], x["depth"], x["parent"] and x["parent"]["first"], x["n"], x["children"], x["leaves"], x["saved"],
                            x["ends"].hexdigest() if x["ends"] else NO_ENDS, x["path"], x["tokens"]))
        nodes.clear()
        stack.clear()

    for batch in batches:
        for turns, tokens, n, first, ids, at in zip(batch["turns"], batch["tokens"], batch["n"], batch["first"], batch["ids"], batch["at"]):
            turns = list(turns)
            same = next((i for i, (a, b) in enumerate(zip(turns, last)) if a != b), min(len(turns), len(last)))
            if nodes and same < at:
                close()
            if not nodes:
                same = at - 1
            del stack[max(0, same + 1 - at):]
            for x in stack:
                x["n"] += n
                x["first"] = min(x["first"], first)
            for depth in range(at + len(stack), len(turns) + 1):
                top = not stack and at > 0
                stack.append({"first": first, "depth": depth, "n": n, "children": 0, "leaves": 0, "saved": 0, "ends": None, "turn": turns[depth - 1] if depth else None,
                              "words": int(tokens[depth - 1]) if depth else 0, "parent": stack[-1] if stack else None,
                              "path": turns[:depth] if top else None, "tokens": list(tokens[:depth]) if top else None})
                nodes.append(stack[-1])
            end = stack[-1]
            if end["ends"] is None:
                end["ends"] = hashlib.sha256()
            else:
                end["ends"].update(b",")
            end["ends"].update(ids.encode())
            last = turns
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=columns).astype({"parent_conv_id": "Int64"})
            out = []
    if nodes:
        close()
    yield pd.DataFrame(out, columns=columns).astype({"parent_conv_id": "Int64"})


def _above(tops: DataFrame) -> DataFrame:
    """The nodes above the containers with the top nodes ``tops``, their ``path`` and ``tokens``."""
    level, is_end = F.col("level"), F.element_at("path", -1) == F.lit(END)
    parts = tops.select("*", F.explode(F.sequence(F.lit(0), F.col("depth") - 1)).alias("level"))
    ends = F.when(is_end & (level == F.col("depth") - 1), F.col("ends_sha256"))
    sums = stored(parts.groupBy(_opening("path", level).alias("path")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"),
        F.coalesce(F.max(ends), F.lit(NO_ENDS)).alias("ends_sha256"), F.count_if(~is_end & (level == F.col("depth") - 1)).alias("below"),
        F.any_value(_opening("tokens", level)).alias("tokens")).withColumn("depth", F.size("path")))
    # What these nodes save themselves and how many children they are adds to those above them.
    own = F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * F.get("tokens", F.col("depth") - 1)).otherwise(0)
    more = (sums.select("path", "depth", own.alias("own"), F.explode(F.sequence(F.lit(0), "depth")).alias("level"))
            .groupBy(_opening("path", level).alias("path")).agg(F.sum("own").alias("own"), F.count_if(level == F.col("depth") - 1).alias("nodes")))
    return sums.join(more, "path").select(
        "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", (F.col("below") + F.col("nodes")).alias("n_children"), "n_leaves",
        (F.col("saved") + F.col("own")).alias("saved_tokens"), "ends_sha256", "path", "tokens")
