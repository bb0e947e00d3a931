"""Temperature mixing: how often to read each source so that small sources are not drowned out.

A source with the share p of all tokens gets a weight in proportion to
p^exponent. An exponent of 1 keeps the natural shares and 0 makes all sources
equal. The exponent is found by bisection. The weights are then turned into
passes over the sources, in permuted blocks, up to each source's token budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed, read


def token_count(text: str = "text") -> Column:
    """Words between white space, and one more for the end of the document."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)) + 1


def mixing_exponent(sizes: DataFrame, evenness: float, max_repeats: float, halvings: int = 24) -> float:
    """The largest exponent whose weights reach the target entropy, unless that repeats a source too often.

    ``sizes`` has one row per source with its ``tokens``. ``evenness`` is the
    target entropy as a share of the entropy of equal weights. The largest
    source is read once; a source may be read ``max_repeats`` times at most,
    and that limit wins over the target. Each halving is one aggregation over
    the sources, so their number has no limit.
    """
    whole = sizes.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens"), F.count("*")).first()
    total, smallest, largest, count = whole
    if count < 2 or smallest == largest:
        return 1.0
    log_share = F.log(F.col("tokens") / F.lit(float(total)))
    target = F.log(F.lit(float(count))) * evenness

    def good(exponent: float) -> tuple[bool, bool]:
        power = F.exp(log_share * exponent)
        entropy = F.log(F.sum(power)) - exponent * F.sum(power * log_share) / F.sum(power)
        return sizes.agg(entropy >= target).first()[0], (largest / smallest) ** (1 - exponent) <= max_repeats

    low, high = 0.0, 1.0
    if all(good(high)):
        return high
    for _ in range(halvings):
        middle = (low + high) / 2
        even_enough, within_limit = good(middle)
        if within_limit and not even_enough:
            high = middle
        else:
            low = middle
    return high


def mix_sources(
    docs: DataFrame, evenness: float = 0.98, max_repeats: float = 2.0, block_tokens: int = 250_000, seed: int = 17
) -> DataFrame:
    """A reading schedule of ``(doc_id, source, tokens, weight, pass, block, position)``.

    A row is one reading of one document. ``weight`` is the source's share of
    all tokens read. Sorting by ``position``, from 0 to 1, gives a stream in
    which the weights hold throughout. No document is left out: the largest
    source is read once, others once or more.

    Documents are dealt into blocks of about ``block_tokens`` by a hash of
    their id. Each pass reads a source's blocks in a new order; the last pass
    stops when the source's budget is spent, to within one document. So a
    source is never ordered as a whole, however large it is.

    A null source is a source of its own, and a null or empty text has one
    token. Repeated rows are read once each.
    """
    sized = docs.select("doc_id", "source", token_count().alias("tokens"))
    sizes = checkpointed(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    exponent = mixing_exponent(sizes, evenness, max_repeats)
    largest = sizes.agg(F.max("tokens").alias("largest"))
    budgets = sizes.crossJoin(F.broadcast(largest)).select(  # one row on the right
        F.col("source").alias("of_source"),
        (F.col("tokens") * F.pow(F.col("largest") / F.col("tokens"), 1 - exponent)).alias("budget"),
        F.col("tokens").alias("source_tokens"),
        F.ceil(F.col("tokens") / block_tokens).alias("blocks"),
    )
    budgets = checkpointed(budgets)
    read_in_all = budgets.agg(F.sum("budget")).first()[0] or 1.0

    order = F.xxhash64("doc_id", F.lit(seed))
    in_block = Window.partitionBy("source", "block").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (
        sized.join(budgets, F.col("source").eqNullSafe(F.col("of_source")))
        .select("doc_id", "source", "tokens", "budget", "source_tokens", order.alias("order"), F.pmod(order, "blocks").alias("block"))
        .withColumn("before", F.coalesce(F.sum("tokens").over(in_block), F.lit(0)))
    )
    in_pass = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        dealt.groupBy("source", "block").agg(F.sum("tokens").alias("size"), F.first("budget").alias("b"), F.first("source_tokens").alias("t"))
        .select("source", "block", "size", F.explode(F.expr("sequence(0L, greatest(ceil(b / t - 1e-9), 1L) - 1)")).alias("pass"))
        .withColumn("begin", F.coalesce(F.sum("size").over(in_pass), F.lit(0)))
        .select(F.col("source").alias("s"), F.col("block").alias("k"), "pass", "begin")
    )
    start = F.col("pass") * F.col("source_tokens") + F.col("begin") + F.col("before")
    return (
        dealt.join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("k")))
        .where((F.col("pass") == 0) | (start < F.col("budget")))
        .select(
            "doc_id", "source", "tokens", (F.col("budget") / read_in_all).alias("weight"), "pass", "block",
            F.least(start / F.col("budget"), F.lit(1.0)).alias("position"),
        )
    )


def repeat_by_source(docs: DataFrame, **options) -> DataFrame:
    """The documents, each as often as the schedule of :func:`mix_sources` reads it.

    Takes and returns any columns, among them ``doc_id``, ``text`` and
    ``source``. Rows without ``doc_id`` stay once.
    """
    times = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_doc")).agg((F.max("pass") + 1).alias("_times"))
    joined = docs.join(times, docs["doc_id"] == times["_doc"], "left")
    copies = F.explode(F.sequence(F.lit(1), F.coalesce("_times", F.lit(1)))).alias("_copy")
    return joined.select(*docs.columns, copies).drop("_copy")


def source_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading schedule of all documents."""
    return mix_sources(read(spark, tables_dir, "documents"))
