"""Fuzzy line deduplication: of each group of alike lines, one line stays in the whole collection.

A line's shingles are all its runs of ten characters. Lines are compared by the
Jaccard similarity of their shingle sets: MinHash bands propose pairs, the exact
similarity confirms them, and linked lines form components.
"""

from __future__ import annotations

from functools import reduce
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import checkpointed, read, text_key

#: Characters of a shingle; a shorter line is one shingle.
SHINGLE = 10
#: A line's bitmap of all its shingles has so many words of 64 bits.
WORDS = 16
#: Standard deviations above what is expected at the wanted similarity, up to which bitmaps of very long lines may differ.
DEVIATIONS = 5
#: Lines of a group that are compared with the others in one partition.
BLOCK = 1000
#: Up to so many lines are looked up while the documents are read; more are joined by a shuffle.
LOOKED_UP = 500_000


def shingle_places(text: str) -> Column:
    """Where the shingles of a line start, which is given with four bytes for each character."""
    return F.sequence(F.lit(1), F.greatest(F.length(text) - 4 * SHINGLE + 1, F.lit(1)), F.lit(4))


def shingle_at(text: str, place: Column) -> Column:
    return F.substring(F.col(text), place, F.lit(4 * SHINGLE))


def shingle_hashes(text: str) -> Column:
    """The different hashes of a line's shingles."""
    return F.array_distinct(F.transform(shingle_places(text), lambda place: F.xxhash64(shingle_at(text, place))))


def fewest_common(similarity: float) -> Column:
    """The shingles that ``a`` and ``b`` must have in common: common / (a + b - common) >= similarity."""
    return similarity / (1 + similarity) * (F.col("a_size") + F.col("b_size")) - 1e-6


def bits_apart() -> Column:
    """In how many bits the bitmaps of ``a`` and ``b`` differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"a_bits{i}").bitwiseXOR(F.col(f"b_bits{i}"))) for i in range(WORDS)])


def possible(similarity: float) -> Column:
    """Whether ``a`` and ``b`` can be alike by their numbers of shingles and their bitmaps.

    Bitmaps never differ in more bits than the sets have members apart. Those
    of very long lines differ in fewer, since members fall on the same bits.
    """
    lacking = F.col("a_size") + F.col("b_size") - 2 * fewest_common(similarity)
    bits = 64 * WORDS
    expected = bits / 2 * (1 - F.exp(-2 * lacking / bits)) + DEVIATIONS * sqrt(bits) / 2
    return (F.abs(F.col("a_size") - F.col("b_size")) <= lacking) & (bits_apart() <= F.least(lacking, expected))


def side(facts: DataFrame, name: str, *columns: str) -> DataFrame:
    return facts.select(F.col("line_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])


def grouped_lines(lines: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(band_key, line_id, first, previous)`` of lines that share a band key with another one.

    The signature has the smallest shingle under each of several orders, which
    are made from one hash by flipping some of its bits. Minima are combined
    before the shuffle, so that no shingle leaves its partition.
    """
    shingles = lines.select("line_id", F.encode("line", "UTF-32").alias("text")).select(
        "line_id", "text", F.explode(shingle_places("text")).alias("place")
    ).select("line_id", F.hash(shingle_at("text", F.col("place"))).alias("shingle"))
    flips = [i * 0x9E3779B9 % 2**32 - 2**31 for i in range(bands * rows)]
    signed = shingles.groupBy("line_id").agg(
        *[F.min(F.col("shingle").bitwiseXOR(F.lit(flip))).alias(f"least{i}") for i, flip in enumerate(flips)]
    )
    keys = [F.xxhash64(F.lit(band), *[f"least{band * rows + row}" for row in range(rows)]) for band in range(bands)]
    keyed = signed.select("line_id", F.col("least0").alias("rank"), F.explode(F.array(*keys)).alias("band_key"))
    group = Window.partitionBy("band_key").orderBy("rank", "line_id")
    near = keyed.select(
        "band_key", "line_id", F.first("line_id").over(group).alias("first"),
        F.lag("line_id").over(group).alias("previous"), F.lead("line_id").over(group).alias("next"),
    )
    return checkpointed(near.where("previous is not null or next is not null").drop("next"))


def line_facts(lines: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(line_id, text)`` of each wanted line, and ``(line_id, size, bits0, ...)`` with the number of its shingles and
    its bitmap, in which a bit tells whether an odd number of them fell on it."""
    wanted = checkpointed(wanted)
    if wanted.count() <= LOOKED_UP:
        wanted = F.broadcast(wanted)
    texts = checkpointed(lines.join(wanted, "line_id", "left_semi").dropDuplicates(["line_id"]).select("line_id", F.encode("line", "UTF-32").alias("text")))
    shingles = texts.select("line_id", F.explode(shingle_hashes("text")).alias("shingle")).select(
        "line_id", F.col("shingle").bitwiseAND(WORDS - 1).alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("shingle", 8).bitwiseAND(63).cast("int")).alias("bit"),
    )
    words = [F.coalesce(F.bit_xor(F.when(F.col("word") == i, F.col("bit"))), F.lit(0).cast("long")).alias(f"bits{i}") for i in range(WORDS)]
    return texts, checkpointed(shingles.groupBy("line_id").agg(F.count("*").alias("size"), *words))


def confirmed(pairs: DataFrame, texts: DataFrame, facts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of lines that are alike by all their shingles."""
    sized = pairs.select("a", "b").join(side(facts, "a", "size"), "a").join(side(facts, "b", "size"), "b")
    both = sized.join(side(texts, "b", "text"), "b").join(side(texts, "a", "text"), "a")
    # the numbers of shingles are known, so that each line is cut into shingles only once
    common = F.size(F.array_intersect(shingle_hashes("a_text"), shingle_hashes("b_text")))
    return both.where(common >= fewest_common(similarity)).select("a", "b")


def nearest(pairs: DataFrame) -> DataFrame:
    """Of pairs ``(a, b, apart)``, the nearest one of each line."""
    ends = pairs.select("apart", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    found = ends.groupBy("pair.a").agg(F.min_by("pair.b", F.struct("apart", "pair.b")).alias("b"))
    return checkpointed(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def unlinked_pairs(groups: DataFrame, facts: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """``(a, b, apart)``: possible pairs of a group whose lines are in different components."""
    placed = groups.join(connected_components(links), F.col("line_id") == F.col("node"), "left").select(
        "band_key", "line_id", F.coalesce("component", "line_id").alias("component")
    )
    split = placed.groupBy("band_key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    ).where("low != high").select("band_key", "blocks")
    columns = ["component", "size", *[f"bits{i}" for i in range(WORDS)]]
    dealt = checkpointed(placed.join(split, "band_key").join(facts, "line_id"))
    own = side(dealt, "a", *columns, "band_key", "blocks").withColumn("block", F.pmod(F.xxhash64("a"), "a_blocks"))
    others = side(dealt, "b", *columns, "band_key", "blocks").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("b_blocks") - 1)))
    met = own.join(others, (F.col("a_band_key") == F.col("b_band_key")) & (own["block"] == others["block"]))
    found = met.where((F.col("a_component") < F.col("b_component")) & possible(similarity))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), bits_apart().alias("apart"))


def similar_lines(lines: DataFrame, similarity: float = 0.8, bands: int = 8, rows: int = 3) -> DataFrame:
    """Links ``(a, b)`` after which any two alike lines with a common band key are in one component.

    ``lines`` has ``(line_id, line)``; rows may repeat. Lines are alike if
    their shingle sets have at least the given Jaccard similarity. Of the
    lines that share a band key, each is first compared with the first of them
    and with its predecessor, which links most that are alike.
    Lines of a group that are then in different components are compared with
    their nearest line in another one, as long as that links any, and at last
    with all that their bitmaps allow.
    """
    groups = grouped_lines(lines, bands, rows)
    texts, facts = line_facts(lines, groups.select("line_id").distinct())
    bits = ["size", *[f"bits{i}" for i in range(WORDS)]]
    pairs = groups.where("previous is not null").select(F.explode(F.array("first", "previous")).alias("a"), F.col("line_id").alias("b")).distinct()
    met = pairs.join(side(facts, "a", *bits), "a").join(side(facts, "b", *bits), "b").where(possible(similarity))
    tried = checkpointed(met.select("a", "b"))
    links = checkpointed(confirmed(tried, texts, facts, similarity))
    while True:
        known = F.broadcast(tried) if tried.count() <= LOOKED_UP else tried
        # not written: a large group has many possible pairs, of which each line keeps one
        left = unlinked_pairs(groups, facts, links, similarity).join(known, ["a", "b"], "left_anti")
        now = nearest(left)
        new = checkpointed(confirmed(now, texts, facts, similarity))
        if new.isEmpty():
            return links.union(confirmed(left.join(now, ["a", "b"], "left_anti").select("a", "b").distinct(), texts, facts, similarity))
        links, tried = checkpointed(links.union(new)), checkpointed(tried.union(now))


def own_lines(min_chars: int) -> Column:
    """A document's lines, each one of at least ``min_chars`` characters once.

    Shorter lines are listed as often as they stand there, with their number
    and a line break before them, which no other line has.
    """
    return F.array_distinct(F.transform(F.split("text", "\n"), lambda line, i: F.when(F.length(line) >= min_chars, line).otherwise(
        F.concat(i.cast("string"), F.lit("\n"), line)
    )))


def plain(line: Column) -> Column:
    """A line of :func:`own_lines` as it stands in the text."""
    return F.substring_index(line, "\n", -1)


def repeated_lines(
    docs: DataFrame, similarity: float = 0.8, bands: int = 8, rows: int = 3, min_chars: int = 20
) -> DataFrame:
    """Lines to take out of each document: ``(doc_id, row_key, places)``, for documents that lose any.

    Lines are compared if one of ``bands`` keys is equal, each made of
    ``rows`` minima: at a similarity of 0.8 that is so in 99.7 % of cases, at
    0.9 in all but one of 30,000. Of each component of alike lines, the line
    stays whose document has the smallest ``doc_id``. Places count from 0 in :func:`own_lines`; ``row_key``
    is a hash of ``text``. Lines with fewer than
    ``min_chars`` characters are alike only if they are equal, and lines
    without text are left alone. Documents with null ``doc_id`` or
    null text take no part.
    """
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("row_key"), F.posexplode(own_lines(min_chars)).alias("place", "line"))
        .withColumn("line", plain(F.col("line"))).where(F.col("line").rlike(r"[^\s\p{Z}]"))
        .select("doc_id", "row_key", "place", text_key("line").alias("line_id"), "line")
    )
    links = similar_lines(lines.where(F.length("line") >= min_chars).select("line_id", "line"), similarity, bands, rows)
    components = connected_components(links)
    members = checkpointed(components.union(components.select("component", "component")).distinct())

    homes = lines.groupBy("line_id").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    placed = homes.join(members.withColumnRenamed("node", "line_id"), "line_id", "left").where("component is not null or first_doc != last_doc")
    placed = checkpointed(placed)
    kept = placed.where("component is not null").groupBy("component").agg(F.min(F.struct("first_doc", "line_id")).alias("kept"))
    decided = placed.join(kept, "component", "left").withColumn("lost", F.expr("coalesce(line_id != kept.line_id, false)")).where(
        "lost or first_doc != last_doc"
    ).select("line_id", F.when(~F.col("lost"), F.col("first_doc")).alias("home"))
    return (
        lines.select("doc_id", "row_key", "place", "line_id").join(decided, "line_id").where("home is null or home != doc_id")
        .groupBy("doc_id", "row_key").agg(F.collect_set("place").alias("places"))
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """The documents without lines that the collection already has elsewhere.

    Takes and returns any columns, among them ``doc_id`` and ``text``, and adds
    ``lines_dropped``, the number of lines taken out. Within a document, a
    line of at least ``min_chars`` characters stays once; a shorter one stays
    as often as it is there, as in a refrain. Options are those of :func:`repeated_lines`. Null and empty texts, and
    documents without ``doc_id``, stay as they are.
    """
    gone = repeated_lines(docs, **options)
    # the caller's columns stay together, so that none can clash with one of these
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    joined = rows.join(gone, (F.col("id") == gone["doc_id"]) & (F.col("hash") == gone["row_key"]), "left")
    own = joined.select("row", "text", "places", F.when(F.col("id").isNotNull(), own_lines(options.get("min_chars", 20))).alias("own"))
    every = F.sequence(F.lit(0), F.size("own") - 1)
    left = own.withColumn("left", F.when(F.col("places").isNull(), every).otherwise(F.array_except(every, "places")))
    dropped = F.when(F.col("own").isNotNull(), F.size(F.split("text", "\n")) - F.size("left")).otherwise(0)
    counted = left.withColumn("dropped", dropped)
    rest = F.array_join(F.transform("left", lambda place: plain(F.get("own", place))), "\n")
    text = F.when(F.col("dropped") > 0, rest).otherwise(F.col("text")).alias("text")
    return counted.select(
        *[text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "lines_dropped"], F.col("dropped").alias("lines_dropped")
    )


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that is left of it and the number of lines taken out."""
    return drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
