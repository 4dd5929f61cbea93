"""Even-sized shards by histogram sort.

Rows are ordered by the hash of their text, then by the hash of their id.
The cuts between shards are found without sorting: each round counts the
exact bytes below evenly spaced probes between the known neighbours of
every cut, and narrows the cut to the gap between two probes, until the
bytes below a probe are within tolerance of the wanted share. Then every
row's shard is known from the cuts alone, and the rows move once.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.numbering import number_rows
from clickscope.llm.tables import read_table, saved

PROBE_BITS = 10
LEVELS_PER_KEY = 6  # of 10 bits each: 60 bits of a hash
TOLERANCE = 0.005
GROUP_TOLERANCE = 0.05


@dataclass
class _Cut:
    """A cut in search: the probes chosen so far, and the bytes below the range they leave."""

    goal: float
    path: tuple[int, ...] = ()
    below: int = 0
    done: bool = False


def _level_digit(level: int) -> Column:
    key = F.col("_key") if level < LEVELS_PER_KEY else F.col("_tie")
    shift = PROBE_BITS * (LEVELS_PER_KEY - 1 - level % LEVELS_PER_KEY)
    return F.shiftright(key, shift).bitwiseAND((1 << PROBE_BITS) - 1)


def _path_keys(path: tuple[int, ...]) -> tuple[int, int]:
    """The (key, tie) pair at which the range of ``path`` begins."""
    digits = [*path, *[0] * (2 * LEVELS_PER_KEY - len(path))]
    halves = digits[:LEVELS_PER_KEY], digits[LEVELS_PER_KEY:]
    return tuple(sum(d << (PROBE_BITS * (LEVELS_PER_KEY - 1 - i)) for i, d in enumerate(half)) for half in halves)


def _after(path: tuple[int, ...]) -> tuple[int, ...]:
    """The path of the range that follows ``path`` on its level, carrying over where it was the last."""
    digits = list(path)
    for i in reversed(range(len(digits))):
        if digits[i] + 1 < 1 << PROBE_BITS:
            return (*digits[:i], digits[i] + 1)
    return path


def find_cuts(
    keys: DataFrame, shards: int, tolerance: float = TOLERANCE, group_tolerance: float = GROUP_TOLERANCE
) -> list[tuple[int, int]]:
    """The (key, tie) pairs at which shards 1, 2, ... begin, from rows of ``_key``, ``_tie`` and ``_size``.

    A round gathers at most 1,024 sums for each open cut. ``tolerance``
    and ``group_tolerance`` are shares of one shard's bytes: a cut ends
    its search within the first; rows of one key are only parted when
    keeping them together would miss by more than the second.
    """
    total = keys.agg(F.sum("_size")).first()[0] or 0
    share = total / shards
    cuts = [_Cut(share * i) for i in range(1, shards)] if total else []
    for level in range(2 * LEVELS_PER_KEY):
        active = {c.path for c in cuts if not c.done}
        if not active:
            break
        inside = keys
        if level:
            starts = {path: _path_keys(path) for path in active}
            wanted = F.array_contains(F.from_json(F.lit(json.dumps(sorted({k for k, _ in starts.values()}))), "array<bigint>"), _range_start(min(level, LEVELS_PER_KEY), "_key"))
            if level > LEVELS_PER_KEY:
                ties = F.from_json(F.lit(json.dumps(sorted({t for _, t in starts.values()}))), "array<bigint>")
                wanted = wanted & F.array_contains(ties, _range_start(level - LEVELS_PER_KEY, "_tie"))
            inside = keys.where(wanted)
        path_columns = [_range_start(min(level, LEVELS_PER_KEY), "_key"), _range_start(max(0, level - LEVELS_PER_KEY), "_tie")]
        counted = (
            inside.groupBy(path_columns[0].alias("k"), path_columns[1].alias("t"), _level_digit(level).alias("digit"))
            .agg(F.sum("_size").alias("bytes"))
            .collect()
        )
        sums: dict[tuple[int, int], dict[int, int]] = {}
        for row in counted:
            sums.setdefault((row.k, row.t), {})[row.digit] = row.bytes
        slack = share * (group_tolerance if level == LEVELS_PER_KEY - 1 else tolerance)
        for cut in cuts:
            if not cut.done:
                _narrow(cut, sums.get(_path_keys(cut.path), {}), slack, level == 2 * LEVELS_PER_KEY - 1)
    return sorted(_path_keys(c.path) for c in cuts)


def _range_start(levels: int, key: str) -> Column:
    """Where the range of a key's first ``levels`` digits begins."""
    if levels <= 0:
        return F.lit(0).cast("long")
    free = PROBE_BITS * (LEVELS_PER_KEY - levels)
    return F.shiftleft(F.shiftright(F.col(key), free), free)


def _narrow(cut: _Cut, sums: dict[int, int], slack: float, last: bool) -> None:
    """Move ``cut`` into the gap between two probes, or settle it on one of them."""
    below = cut.below
    for digit, size in sorted(sums.items()):
        if below + size < cut.goal:
            below += size
            continue
        low, high = cut.goal - below, below + size - cut.goal
        here = (*cut.path, digit)
        if min(low, high) <= slack or last:
            cut.done = True
            cut.path, cut.below = (here, below) if low <= high else (_after(here), below + size)
        else:
            cut.path, cut.below = here, below
        return
    cut.done = True


def shard_column(cuts: list[tuple[int, int]]) -> Column:
    """The shard of a row from its ``_key`` and ``_tie``: how many cuts are at or below it.

    Cuts are looked up by the first 10 bits of the key, so a row is
    compared with few of them however many shards there are.
    """
    first_bits = PROBE_BITS * (LEVELS_PER_KEY - 1)
    table = [{"base": 0, "cuts": []} for _ in range(1 << PROBE_BITS)]
    for k, t in cuts:
        table[k >> first_bits]["cuts"].append({"k": k, "t": t})
    base = 0
    for entry in table:
        entry["base"] = base
        base += len(entry["cuts"])
    lookup = F.from_json(F.lit(json.dumps(table)), "array<struct<base:int,cuts:array<struct<k:bigint,t:bigint>>>>")
    entry = F.element_at(lookup, (F.shiftright("_key", first_bits) + 1).cast("int"))
    reached = F.filter(
        entry["cuts"], lambda c: (F.col("_key") > c["k"]) | ((F.col("_key") == c["k"]) & (F.col("_tie") >= c["t"]))
    )
    return (entry["base"] + F.size(reached)).cast("int")


def shard_rows(
    rows: DataFrame,
    shards: int,
    size: str,
    group: str,
    unique: str,
    tolerance: float = TOLERANCE,
    group_tolerance: float = GROUP_TOLERANCE,
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards get near equal sums of ``size``. Rows with equal ``group`` stay
    in one shard unless that would unbalance it; nulls count as equal. A
    column of ``rows`` called ``shard`` or ``slot`` is replaced. An empty
    table gives an empty result, and more shards than rows leave some
    shards empty. The result depends on the rows alone, not on their
    order or partitions.
    """
    spark = rows.sparkSession
    keyed = rows.drop("shard", "slot").withColumns({
        "_key": F.shiftrightunsigned(F.xxhash64(F.lit(1), F.col(group)), 4),
        "_tie": F.shiftrightunsigned(F.xxhash64(F.lit(2), F.col(unique)), 4),
        "_size": F.coalesce(F.col(size).cast("long"), F.lit(0)),
    })
    keys = saved(spark, "shard_keys").save(keyed.select("_key", "_tie", "_size"))
    shard = shard_column(find_cuts(keys, shards, tolerance, group_tolerance))
    filled = {r.shard: r.n for r in keys.groupBy(shard.alias("shard")).agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = F.from_json(F.lit(json.dumps([filled.get(i, 0) for i in range(shards)])), "array<bigint>")
    placed = keyed.withColumn("shard", shard)
    numbered = number_rows(placed, ["shard"], unique, F.element_at(counts, F.col("shard") + 1), "slot")
    return numbered.drop("_key", "_tie", "_size")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard, for shards of near equal bytes.

    A document weighs its text's UTF-8 bytes plus 8. Returns doc_id, size,
    text_crc32, law (``bytes``), shard, slot and grown_shard (null: another
    shard count moves every cut).
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
    )
    return shard_rows(docs, shards, "size", "text_key", "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
