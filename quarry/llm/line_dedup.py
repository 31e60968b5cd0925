"""Lines repeated across documents, up to one edited character.

Two texts are one edit apart exactly when they agree before some position and
after it. Every line therefore emits, for each of its positions, a hash of the
line without that character; an edit away, the other line emits the same hash
for the same position. Within such a group all lines are one edit apart, so
the earliest one decides for the whole group and no lines are paired.

To write all variants of long lines would cost their length squared. Lines are
first reduced to those that share an exact half with another line, which any
line within one edit does, and long ones then to the stretch that differs,
again and again, until variants of a short stretch are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.sources.tables import read_table

#: Rows of 64 bits each in the filter of wanted lines, and so its greatest size.
FILTER_ROWS = 1 << 20
#: A line that makes up more than one in so many lines is common.
COMMON_SHARE = 1000
#: Longest stretch whose variants are written out.
STRETCH = 64


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``line`` of all lines with a word."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return split.where(F.btrim("line", F.lit(" \t\n\x0b\f\r")) != "")


def halves(line: Column) -> Column:
    """Hashes of the exact halves that lines one edit apart can share."""
    n = F.length(line)
    half = lambda size: F.array(F.xxhash64(F.lit("left"), size, F.left(line, size)), F.xxhash64(F.lit("right"), size, F.right(line, size)))
    return F.array_distinct(F.concat(half(F.floor(n / 2).cast("int")), half(F.floor((n - 1) / 2).cast("int"))))


def with_partner(rows: DataFrame, key: str, owner: str) -> DataFrame:
    """The ``rows`` whose ``key`` belongs to two or more owners."""
    shared = rows.groupBy(key).agg(F.min(owner).alias("_a"), F.max(owner).alias("_b")).where("_a != _b").select(key)
    return rows.join(shared, key, "left_semi")


def likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``hash`` is in ``wanted``, and a few others.

    A bit map of fixed size, sent to every executor, spares a shuffle most of
    the rows that it would only drop.
    """
    slot, bit = F.pmod("hash", F.lit(FILTER_ROWS)).alias("slot"), F.pmod(F.shiftright("hash", 32), F.lit(64)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = wanted.groupBy(slot).agg(F.bit_or(mark).alias("bits"))
    return rows.withColumn("slot", slot).join(F.broadcast(bits), "slot").where(F.getbit("bits", bit) == 1).drop("slot", "bits")


def narrowed(rows: DataFrame, block: int) -> DataFrame:
    """Cuts equal text off both ends of ``rest``, in blocks.

    For every place that an edit can have, what lies in whole blocks before it
    and after it becomes part of ``near``, and the stretch between is left.
    """
    n, i = F.length("rest"), F.col("i")
    cut = rows.withColumn("i", F.explode(F.sequence(F.lit(0), F.floor(n / block).cast("int"))))
    ends = F.floor((n - i * block) / block).cast("int")
    cut = cut.withColumn("j", F.explode(F.filter(F.array(ends, ends - 1), lambda j: j >= 0)))
    left, right = i * block, F.col("j") * block
    near = F.xxhash64("near", i, F.col("j"), F.left("rest", left), F.right("rest", right))
    return cut.select("hash", "first", near.alias("near"), F.substring(F.col("rest"), left + 1, n - left - right).alias("rest"))


def one_edit_groups(lines: DataFrame) -> DataFrame:
    """``hash`` of a line and the earliest place ``first`` of lines near it.

    ``lines`` has one row per distinct line: ``hash``, ``first`` (its earliest
    place) and ``line``.
    """
    rest = lines.select("hash", "first", F.lit(0).cast("long").alias("near"), F.col("line").alias("rest"))
    short = []
    while True:
        # A text just above a limit also counts as one below it, so that two
        # texts on either side of the limit meet.
        short.append(rest.where(F.length("rest") <= STRETCH + 1))
        longest = rest.agg(F.max(F.length("rest"))).first()[0] or 0
        if longest <= STRETCH:
            break
        steps, low = [], STRETCH
        while low < longest:
            inside = (F.length("rest") > low) & (F.length("rest") <= 8 * low + 1)
            steps.append(narrowed(rest.where(inside), low // 2))
            low *= 8
        rest = steps[0]
        for step in steps[1:]:
            rest = rest.unionByName(step)
        rest = stored(with_partner(rest.distinct(), "near", "hash"), "line-stretches")
    stretches = short[0]
    for more in short[1:]:
        stretches = stretches.unionByName(more)
    n, i = F.length("rest"), F.col("i")
    without = F.concat(F.left("rest", i), F.substring(F.col("rest"), i + 2, n))
    dropped = stretches.withColumn("i", F.explode(F.sequence(F.lit(0), n - 1))).where("length(rest) > 0").select("hash", "first", F.xxhash64("near", i, without).alias("key"), F.xxhash64("near", F.lit(-1), without).alias("whole"))
    replaced = dropped.select("hash", "first", "key")
    # A line that lacks a character equals the other line's variant as a whole.
    longer = dropped.select("hash", "first", F.col("whole").alias("key"), F.lit(False).alias("full"))
    full = stretches.select("hash", "first", F.xxhash64("near", F.lit(-1), "rest").alias("key"), F.lit(True).alias("full"))
    groups = replaced.groupBy("key").agg(F.min("first").alias("least"))
    same_place = replaced.join(groups, "key").select("hash", "least")
    sides = stored(longer.union(full).distinct(), "line-variants")
    by_side = sides.groupBy("key", "full").agg(F.min("first").alias("least")).withColumn("full", ~F.col("full"))
    other_side = sides.join(by_side, ["key", "full"]).select("hash", "least")
    return same_place.union(other_side).groupBy("hash").agg(F.min("least").alias("near_first"))


def repeated_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """Lines that an earlier line repeats, up to one edited character.

    Lines of fewer than ``least_chars`` characters must be equal: an edit
    makes another word of a short line.

    Returns ``doc_id``, ``line_no``, ``keep_doc_id``, ``keep_line_no`` (the
    earliest line equal to it or one edit away, by document and line number)
    and ``edits`` (0 or 1). Lines without a word never count. Null texts have
    no lines; repeated rows of a document share places, so the document does
    not repeat itself. Lines of a null ``doc_id`` come first. An empty table
    gives an empty result.
    """
    lines = text_lines(docs).select(F.struct("doc_id", "line_no").alias("place"), F.xxhash64("line").alias("hash"), "line")
    places = stored(lines.select("place", "hash"), "line-places")
    first = stored(places.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n")), "first-lines")

    long = lines.where(F.length("line") >= least_chars)
    half = long.select("hash", F.explode(halves(F.col("line"))).alias("half"))
    near = stored(with_partner(half.distinct(), "half", "hash").select("hash").distinct(), "near-lines")
    # A semi join of the lines themselves would be moved ahead of the filter.
    wanted = first.join(near, "hash", "left_semi")
    texts = likely(long, near).join(wanted, "hash").where("place = first").select("hash", "first", "line")
    texts = stored(texts.dropDuplicates(["hash"]), "line-texts")
    groups = one_edit_groups(texts)

    # The edit distance of each line and the one it would give way to is checked.
    found = groups.join(texts, "hash").where("near_first < first").join(texts.select(F.col("first").alias("near_first"), F.col("line").alias("other")), "near_first")
    checked = stored(found.where(F.levenshtein("line", "other", 1) == 1).select("hash", "near_first"), "line-edits")
    keep = first.join(checked, "hash", "left").where("n > 1 OR near_first IS NOT NULL")
    keep = keep.select("hash", "n", F.coalesce("near_first", "first").alias("keep"), F.col("near_first").isNotNull().cast("int").alias("edits"))
    # Common lines are few, so they go to their copies; others meet by hash.
    often = F.col("n") * COMMON_SHARE > places.count()
    common, rare = F.broadcast(keep.where(often)), keep.where(~often)
    found = places.join(common, "hash").unionByName(places.join(common, "hash", "left_anti").join(rare, "hash"))
    return found.where("keep < place").select(
        "place.*", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"), "edits"
    )


def repeated_document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All lines of all documents that repeat an earlier line."""
    return repeated_lines(read_table(spark, base_dir, "documents"))
