"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the copies of it that the mix should hold.
Among all rates between 0 and the cap that give each source its target of
words, entropy balancing takes those closest to 1 in relative entropy, so
as many different documents as possible stay. They have the form
``min(cap, exp(tilt * words))`` with one tilt for each source, and the
tilts minimise a convex dual, which Newton steps solve. Documents of one
source and length share a rate, so the steps run over a table of counts by
source and length. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.numbering import number_rows
from clickscope.llm.tables import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
MAX_STEPS = 60
CLOSE_ENOUGH = 1e-7


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """One row per source of ``sizes`` (_source, source, source_size) with its ``target``.

    Sources in code-point order, null last, take the weights in turn. The
    targets share out the words of all sources by weight, except that none
    exceeds ``cap`` times its source's words; what that leaves over is
    shared among the others by weight again. Sources are ordered by the
    target per weight at which they reach their cap: those that the common
    level passes are a run at the beginning, found with running sums.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")),
        "most": (F.col("source_size") * cap).cast("double"),
    })
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("most") / F.col("weight"), "_source").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    capped = weighed.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    common = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "_source", "level"))).over(everything)
    return capped.withColumn(
        "target", F.when(F.col("full"), F.col("most")).otherwise(common["level"] * F.col("weight"))
    ).select("_source", "source_size", "target")


def solve_tilts(cells: DataFrame, targets: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """The tilt of every source, by Newton steps on the dual.

    ``cells`` counts documents by _source and size. A step sums each
    source's words and their slope under the present tilt; it is taken on
    the logarithm of the words, which is close to linear. A tilt always
    stays between bounds known to hold the solution, and a step that would
    leave them halves them instead. Every step's table is saved.
    """
    spark = cells.sparkSession
    rounds = saved(spark, "mixing_tilts")
    wanted = F.log(F.col("target") / F.col("source_size"))
    shape = cells.where("size > 0").groupBy("_source").agg(
        F.min("size").alias("shortest"), (F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("typical")
    )
    tilts = rounds.save(
        targets.join(shape, "_source").select(
            "_source",
            "target",
            (wanted / F.col("typical")).alias("tilt"),
            F.least(F.lit(0.0), wanted / F.col("shortest")).alias("low"),
            F.greatest(F.lit(0.0), wanted / F.col("shortest")).alias("high"),
            F.lit(False).alias("done"),
        )
    )
    for _ in range(MAX_STEPS):
        rate = document_rate(F.col("tilt"), F.col("size"), cap)
        words = F.col("n") * F.col("size") * rate
        sums = cells.join(tilts, "_source").groupBy("_source").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < cap, words * F.col("size")).otherwise(0.0)).alias("slope")
        )
        off = F.log(F.col("words") / F.col("target"))
        low = F.when(off < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off < 0, F.col("high")).otherwise(F.col("tilt"))
        step = F.col("tilt") - off * F.col("words") / F.col("slope")
        done = F.col("done") | (F.abs(off) < CLOSE_ENOUGH) | (F.col("high") - F.col("low") <= 1e-15)
        moved = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        tilts = rounds.save(
            tilts.join(sums, "_source").select(
                "_source",
                "target",
                F.when(done, F.col("tilt")).otherwise(moved).alias("tilt"),
                low.alias("low"),
                high.alias("high"),
                done.alias("done"),
            )
        )
        if tilts.where(~F.col("done")).isEmpty():
            break
    return tilts.select("_source", "tilt")


def document_rate(tilt: Column, size: Column, cap: int = MAX_COPIES) -> Column:
    """Expected copies of a document: the exponential tilt of its length, up to the cap."""
    return F.least(F.lit(float(cap)), F.exp(F.least(tilt * size, F.lit(50.0))))


def round_copies(cells: DataFrame, tilts: DataFrame, targets: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """``cells`` with ``copies``, the whole number of copies that all documents of a cell have together.

    From the longest documents down, running sums of rates are cut to
    whole numbers, which leaves a source at most about half its longest
    document away from its target. Single copies, again from the longest
    down, then make up what is missing or over. Rates are taken to a
    millionth, so that reruns agree to the last copy.
    """
    expected = F.round(document_rate(F.col("tilt"), F.col("size"), cap) * 1_000_000).cast("long") * F.col("n")
    down = Window.partitionBy("_source").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, 0)
    rated = cells.join(tilts, "_source").withColumn("_expected", expected)
    summed = rated.withColumn("_sum", F.sum("_expected").over(down) + 500_000)
    whole = F.floor(F.col("_sum") / 1_000_000) - F.floor((F.col("_sum") - F.col("_expected")) / 1_000_000)
    rounded = summed.select("_source", "size", "n", F.least(whole, F.col("n") * cap).alias("copies"))
    # Room to add and to take away by length, longest first, and what each length then changes.
    sources = rounded.groupBy("_source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"),
        F.sort_array(
            F.collect_list(F.struct("size", (F.col("n") * cap - F.col("copies")).alias("more"), F.col("copies").alias("less"))),
            asc=False,
        ).alias("lengths"),
    )
    changes = F.expr("""
        aggregate(
            lengths,
            named_struct('missing', missing, 'changes', cast(array() AS array<struct<size:bigint,change:bigint>>)),
            (found, x) -> CASE WHEN abs(found.missing) < x.size THEN found ELSE named_struct(
                'missing', found.missing - x.size * greatest(-x.less, least(x.more, cast(found.missing / x.size AS bigint))),
                'changes', concat(found.changes, array(named_struct(
                    'size', x.size, 'change', greatest(-x.less, least(x.more, cast(found.missing / x.size AS bigint)))))))
            END
        ).changes""")
    mended = (
        sources.join(targets, "_source")
        .withColumn("missing", F.round(F.col("target")).cast("long") - F.col("taken"))
        .select("_source", F.inline(changes))
        .where("change != 0")
    )
    return rounded.join(mended, ["_source", "size"], "left").select(
        "_source", "size", "n", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = MAX_COPIES
) -> DataFrame:
    """Copies of every document for a mix as large as the input, sources weighed by ``weights``.

    Needs doc_id, text and source; returns doc_id, size (words),
    source_size, target (both the source's), copies and taken (copies
    times size). A null source is one source, last in order; an empty
    source is another. Documents without words are kept once and weigh
    nothing. An empty table gives an empty result. The result depends on
    the rows alone, so reruns agree.
    """
    spark = docs.sparkSession
    rounds = saved(spark, "mixing")
    named = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source"))
    sizes = rounds.save(docs.select("doc_id", "source", named.alias("_source"), count_words(F.col("text")).alias("size")))
    cells = rounds.save(sizes.groupBy("_source", "source", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = cells.groupBy("_source", "source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = rounds.save(source_targets(sources, weights, cap))
    counts = cells.where("size > 0").select("_source", "size", "n")
    copies = rounds.save(round_copies(counts, solve_tilts(counts, targets, cap), targets, cap))
    known = (
        sizes.drop("source")
        .join(targets, "_source")
        .join(copies, ["_source", "size"], "left")
        .withColumns({"n": F.coalesce("n", F.lit(1)), "copies": F.coalesce("copies", F.lit(1))})
    )
    # Documents of a cell differ by one copy at most: the first ones by hash take the remainder.
    ordered = number_rows(known.withColumn("_order", F.xxhash64("doc_id")), ["_source", "size"], "_order", F.col("n"), "_rank")
    each = F.floor(F.col("copies") / F.col("n")) + (F.col("_rank") < F.col("copies") % F.col("n")).cast("long")
    return ordered.withColumn("copies", F.when(F.col("size") > 0, each).otherwise(F.lit(1))).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its copies say. Rows of one doc_id are taken alike."""
    copies = mix_sources(docs, weights, cap).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    counted = docs.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each: doc_id, size, source_size, target, taken, copies."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
