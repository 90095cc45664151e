"""Mixing sources to target weights by weighted random order within each source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from texspark.llm.common import numbered_columns, row_key, written
from texspark.session import read_table

#: Slices of a source's random order; only the slice in which the budget ends is sorted row by row.
SLICES = 4096
#: How often a budget is filled: once in order, then with later documents that fit what is left.
FILLINGS = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def clean_share(text: Column) -> Column:
    """Quality weight between 0.5 and 1: the share of characters that are no layout or filler signs."""
    letters = F.length(F.translate(text, "#$%&*|!=<>{}[]~^", ""))
    return F.greatest(F.lit(0.5), F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.5)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Word targets per source from ``source, source_size``.

    Sources in code point order, null last, take the weights in turn.  They
    divide ``share`` times all words by weight, but none gets more than
    ``most`` times its own; what is over goes to the others by weight.
    Sources reach their limit in the order of limit over weight, so running
    sums in that order find the level at which the rest share what is left.
    The table has one row per source.
    """
    if share > most:
        raise ValueError("the mix asks for more words than the sources may give")
    ranked = sizes.withColumn("_n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    limited = (ranked.withColumn("_weight", turn[F.col("_n") % len(weights)])
               .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
               .withColumn("_full_at", F.col("_limit") / F.col("_weight")))
    order = Window.orderBy("_full_at", "_n")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    shared = limited.withColumn("_level", level)
    fits = F.first(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    return shared.withColumn("target", F.least(F.col("_limit"), F.coalesce(fits * F.col("_weight"), F.col("_limit")))).select(
        "source", "source_size", "target")


def _drawn(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """Add each row's size, its key in the source's random order, and the slice of the order that it lies in."""
    row = row_key(F.col(id_col), F.col(source_col), F.col(text_col))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return (docs.withColumn("_size", word_count(F.col(text_col)))
            .withColumn("_key", -F.log(uniform) / clean_share(F.col(text_col)))
            .withColumn("_source", row_key(F.col(source_col))))


def _fill(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Where each source's budget ends among the rows beyond ``after`` that fit it, and what is left of it."""
    fitting = (rows.join(state, "_source").filter((F.col("_key") > F.col("after")) & (F.col("_size") <= F.col("budget")))
               .withColumn("slice", F.floor((1 - F.exp(-F.col("_key"))) * SLICES).cast("int")))
    sums = fitting.groupBy("_source", "slice").agg(F.sum("_size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("_source").orderBy("slice"))
    last = (sums.withColumn("upto", upto).join(state, "_source")
            .groupBy("_source").agg(F.min(F.when(F.col("upto") > F.col("budget"), F.struct("slice", (F.col("upto") - F.col("words")).alias("used")))).alias("cut"),
                                    F.sum("words").alias("all_words")))
    inside = fitting.join(last.filter("cut is not null").select("_source", "cut"), "_source").filter("slice = cut.slice")
    running = F.col("cut.used") + F.sum("_size").over(
        Window.partitionBy("_source").orderBy("_key").rangeBetween(Window.unboundedPreceding, 0))
    ends = (inside.withColumn("running", running).groupBy("_source", "cut.used")
            .agg(F.min(F.when(F.col("running") > F.col("budget"), F.col("_key"))).alias("end"),
                 F.max(F.when(F.col("running") <= F.col("budget"), F.col("running"))).alias("reached")))
    return (state.join(last.select("_source", "all_words"), "_source", "left").join(ends, "_source", "left")
            .select("_source", "after", F.col("budget").alias("fits"), F.coalesce("end", F.lit(float("inf"))).alias("end"),
                    (F.col("budget") - F.coalesce("reached", "used", "all_words", F.lit(0))).alias("rest")))


def _plan(rows: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: its size and target, complete rounds, and for every filling which keys and sizes it takes."""
    rows = written(rows, "mix-rows")
    sizes = rows.groupBy("_source", "source").agg(F.sum("_size").alias("source_size"))
    own = source_targets(sizes.drop("_source"), weights, share, most).withColumn("_source", row_key(F.col("source")))
    rounds = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    plan = written(own.withColumn("rounds", rounds), "mix-targets")
    state = plan.select("_source", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"),
                        F.lit(-1.0).alias("after"))
    for k in range(FILLINGS):
        filled = written(_fill(rows, state), "mix-filling")
        plan = plan.join(filled.select("_source", F.struct("after", "end", "fits").alias(f"filling{k}")), "_source")
        state = filled.select("_source", F.col("rest").alias("budget"), F.col("end").alias("after"))
    return written(plan.drop("source"), "mix-plan")  # a small file, which Spark sends to all tasks by itself


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 42,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add how often the mix takes each document, as the struct ``mix``: ``size`` (words), ``source_size``, ``target`` and ``copies``.

    Every document draws an exponential key, divided by its quality weight, so
    better documents tend to come first in their source.  A source's target
    first takes complete rounds over all its documents, then the first ones in
    key order until the rest of the budget is used.  Documents are taken
    whole; where the next one does not fit, later ones that do fill the gap.

    Null texts have no words and null sources are one source.  Documents
    without words come along with every complete round and while their source
    is being filled.  Repeated rows share their key and are taken together.
    An existing column ``mix`` is replaced, all others stay.

    Keys come from a hash, so reruns agree.  Sums over slices of the order
    decide for all rows but those of the slice in which a budget ends, so a
    source with a third of all rows is never sorted in one task.  Texts are
    not shuffled: what is gathered are sizes and keys, and what comes back is
    one row per source.
    """
    kept = [c for c in docs.columns if c != "mix"]
    names = numbered_columns(kept)
    plain = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    drawn = _drawn(plain, names[id_col], names[text_col], names[source_col], seed)
    plan = _plan(drawn.select("_source", F.col(names[source_col]).alias("source"), "_size", "_key"), weights, share, most)
    taken = F.lit(False)
    for k in range(FILLINGS):
        part = F.col(f"filling{k}")
        taken |= (F.col("_key") > part["after"]) & (F.col("_key") < part["end"]) & (F.col("_size") <= part["fits"])
    return drawn.join(plan, "_source").select(
        *[F.col(n).alias(c) for c, n in names.items()],
        F.struct(F.col("_size").alias("size"), "source_size", "target",
                 F.least(F.col("rounds") + taken.cast("long"), F.lit(most)).alias("copies")).alias("mix"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as it is taken; columns as in ``docs``."""
    names = numbered_columns(docs.columns)
    again = F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies").cast("int")))
    keys = {k: names[settings.pop(k, c)] for k, c in (("id_col", "doc_id"), ("text_col", "text"), ("source_col", "source"))}
    mixed = mix(docs.toDF(*names.values()), **keys, **settings).withColumnRenamed("mix", "_mix")
    return mixed.select(*names.values(), again).select(*[F.col(n).alias(c) for c, n in names.items()])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a training mix that weighs its sources anew."""
    mixed = mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
