"""Cut a corpus into shards of near equal bytes by a histogram sort.

Rows are ordered by a 64-bit key: hash of the text above, hash of the id
below, so equal texts lie side by side and yet a huge group of copies can
still be cut.  Splitters between the parts are found on a narrow stored
table of keys and sizes: each pass counts the exact bytes below evenly spaced
probes and looks closer only around splitters that miss their target by more
than the tolerance.  The documents themselves are then exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.llm.frames import free_names, quoted, stored, without

KEY_BITS = 64
ID_BITS = 24
LOWEST_KEY = -(1 << 63)
#: At most this many counts come back from one pass over the keys.
PROBES_PER_PASS = 1 << 16
ROW_OVERHEAD = 8


@dataclass
class Splitter:
    """A boundary between two parts: rows with a key below ``key`` lie before."""

    target: float
    key: int = LOWEST_KEY
    bytes_below: int = 0
    rows_below: int = 0
    cell: int | None = None  # the probe interval to look into next


def sort_key(text: Column, row_id: Column) -> Column:
    low = (1 << ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(row_id, F.lit("row")).bitwiseAND(F.lit(low)))


def row_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> list[Splitter]:
    """Exact splitters of ``keys`` (key, size) into ``parts`` of near equal bytes.

    Each pass narrows the open splitters' intervals by as many bits as keep
    the counts within ``PROBES_PER_PASS``.  A splitter is settled once the
    nearer end of its interval is within ``tolerance`` of a part's bytes, or
    when only one key is left.
    """
    bits = max(1, min((16 * parts - 1).bit_length(), 20))
    counts = _count_cells(keys, KEY_BITS - bits, None)
    total = sum(size for size, _ in counts.values())
    splitters = [Splitter(total * i / parts) for i in range(1, parts)]
    slack = tolerance * total / parts
    found, below = sorted(counts), [0, 0]
    at = 0
    for s in splitters:
        while at < len(found) and below[0] + counts[found[at]][0] < s.target:
            below = [below[0] + counts[found[at]][0], below[1] + counts[found[at]][1]]
            at += 1
        if at < len(found):
            _settle(s, found[at], *below, *counts[found[at]], KEY_BITS - bits, slack)
    while any(s.cell is not None for s in splitters):
        opened = sorted({s.cell for s in splitters if s.cell is not None})
        shift = KEY_BITS - bits
        more = max(1, min(shift, (PROBES_PER_PASS // len(opened)).bit_length() - 1))
        bits += more
        counts = _count_cells(keys, KEY_BITS - bits, (shift, opened))
        inside: dict[int, list[int]] = {}
        for cell in sorted(counts):
            inside.setdefault(cell >> more, []).append(cell)
        for s in splitters:
            if s.cell is None:
                continue
            size, rows = s.bytes_below, s.rows_below
            for cell in inside[s.cell]:
                if size + counts[cell][0] >= s.target or cell == inside[s.cell][-1]:
                    _settle(s, cell, size, rows, *counts[cell], KEY_BITS - bits, slack)
                    break
                size, rows = size + counts[cell][0], rows + counts[cell][1]
    return splitters


def _settle(s: Splitter, cell: int, size: int, rows: int, cell_size: int, cell_rows: int, shift: int, slack: float) -> None:
    """Put ``s`` at the nearer end of ``cell``; keep the cell if that is too far off."""
    before, after = s.target - size, size + cell_size - s.target
    near_end = after < before
    if min(before, after) <= slack or shift == 0:
        s.cell = None
        s.key = (cell + near_end) << shift
        s.bytes_below, s.rows_below = size + near_end * cell_size, rows + near_end * cell_rows
    else:
        s.cell, s.key, s.bytes_below, s.rows_below = cell, cell << shift, size, rows


def _count_cells(keys: DataFrame, shift: int, within: tuple[int, list[int]] | None) -> dict[int, tuple[int, int]]:
    if within:
        keys = keys.where(F.shiftright("key", within[0]).isin(within[1]))
    counts = keys.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    return {r["cell"]: (r["size"], r["n"]) for r in counts.collect()}


def shard_by_bytes(docs: DataFrame, shards: int, *, id_column: str = "doc_id", text_column: str = "text",
                   tolerance: float = 0.02) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (row number in
    the shard, from 0, without gaps).

    A row weighs its text's UTF-8 bytes plus 8; a null text has none.  Shards
    differ by ``tolerance`` of a part at most, unless one row is larger
    than that.  Equal texts stay together except where a boundary must cut
    their group.  Rows equal in text and id share a key and stay together.
    Columns of ``docs`` named ``size``, ``shard`` or ``slot`` are replaced; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    text, row_id = quoted(text_column), quoted(id_column)
    # Each shard is written by several tasks, as many in all as the session
    # uses for a shuffle.
    runs = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    parts = shards * runs
    keys = stored(docs.select(sort_key(text, row_id).alias("key"), row_bytes(text).alias("size")))
    splitters = [Splitter(0.0), *find_splitters(keys, parts, tolerance)]

    key, part, cell, in_cell, run, size = free_names(docs, ["key", "part", "cell", "in_cell", "run", "size"])
    bits = (4 * parts - 1).bit_length()
    plan = F.broadcast(spark.createDataFrame(_runs_by_cell(splitters, runs, bits), f"{cell} long, {in_cell} array<struct<first_key: long, part: int, shard: int, first_slot: long>>"))
    keyed = docs.withColumns({key: sort_key(text, row_id), size: row_bytes(text)})
    placed = (keyed.join(plan, F.shiftright(key, KEY_BITS - bits) == F.col(cell))
              .withColumn(run, F.element_at(F.filter(in_cell, lambda r: r["first_key"] <= F.col(key)), -1))
              .withColumn(part, F.col(run)["part"])
              .repartitionById(parts, F.col(part)))
    in_part = Window.partitionBy(part).orderBy(key)
    return placed.select(
        *without(docs, ["size", "shard", "slot"]), F.col(size).alias("size"), F.col(run)["shard"].alias("shard"),
        (F.col(run)["first_slot"] + F.row_number().over(in_part) - 1).alias("slot"))


def _runs_by_cell(splitters: list[Splitter], runs: int, bits: int) -> list[tuple[int, list[tuple[int, int, int, int]]]]:
    """For each of ``2 ** bits`` equal cells of the key space, the parts that
    reach into it: first key, part, shard and the slot of the part's first row."""
    shift = KEY_BITS - bits
    parts = [(s.key, i, i // runs, s.rows_below - splitters[i // runs * runs].rows_below) for i, s in enumerate(splitters)]
    table, last = [], 0
    for cell in range(-(1 << bits - 1), 1 << bits - 1):
        first = last
        while last + 1 < len(parts) and parts[last + 1][0] < (cell + 1) << shift:
            last += 1
        table.append((cell, parts[first:last + 1]))
    return table
