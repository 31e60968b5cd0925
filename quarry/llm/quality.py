"""Quality rules whose cutoffs are chosen by a bound on false rejections.

Each rule rejects documents above a cutoff of one measure, such as the share of
repeated lines. Cutoffs come from labelled documents: of a fixed list, a rule
takes the strictest one for which an exact binomial test shows that it rejects
at most 1 % of good documents. The test is made per stratum of text length and
corrected for all tests together, so with 95 % confidence no rule exceeds the
limit in any stratum. A stratum with too few good labels to show this is tested
together with its neighbours, and the limit then holds for them as a whole.
Rules that no cutoff makes safe are off and logged as warnings.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import WHITE_SPACE
from quarry.llm.stored import stored
from quarry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
NGRAM = 5
FEWEST_WORDS, MOST_REPEATED = 10, 20
#: Lower word counts of the strata.
STRATA = (0, 50, 250, 1000)
#: Measures and the cutoffs tried for them; a document above one is rejected.
CUTOFFS = {
    "symbol_share": [0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4],
    "repeated_line_share": [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.8],
    "repeated_word_share": [0.02, 0.04, 0.06, 0.08, 0.1, 0.12, 0.14, 0.16, 0.18, 0.2],
    "word_length": [10, 11, 12, 14, 16, 20, 30, 50],
}
#: Largest share of good documents that a rule may reject, and the chance that
#: any chosen cutoff exceeds it.
FALSE_REJECTIONS, ERROR = 0.01, 0.05

log = logging.getLogger(__name__)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of five words found twice or more in ``words``."""

    def covered(starts: Column) -> Column:
        fresh = F.transform(starts, lambda at, i: F.least(F.lit(NGRAM), F.coalesce(at - F.get(starts, i - 1), F.lit(NGRAM))))
        return F.aggregate(fresh, F.lit(0), lambda a, b: a + b)

    def starts(placed: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(placed, i)["run"] == x["run"], F.lit(False))
        found = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), let(let(placed, starts), covered)).otherwise(0)

    at = F.sequence(F.lit(0), F.size(words) - NGRAM)
    runs = F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(NGRAM)]))
    return F.when(F.size(words) > NGRAM, let(runs, count)).otherwise(0)


def text_measures(text: Column) -> Column:
    """Counts of words, symbols, repeated lines and repeated words of a text.

    Everything is worked out inside the row from its whole text.
    """
    blank = F.lit(WHITE_SPACE)
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, blank)
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, blank) != "")
    word_part = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("repeated")))
    line_part = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct")))
    return let(
        F.struct(word_part.alias("w"), line_part.alias("l")),
        lambda x: F.struct(
            x["w"]["n"].alias("n_words"),
            F.length(without(text, WHITE_SPACE)).cast("long").alias("word_chars"),
            (F.octet_length(text) - F.octet_length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            x["l"]["n"].alias("n_lines"),
            (x["l"]["n"] - x["l"]["distinct"]).alias("n_dup_lines"),
            x["w"]["repeated"].alias("n_repeat_words"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])


def measure(m: Column, name: str) -> Column:
    """What the rule ``name`` cuts, from the fields of :func:`text_measures`."""
    over, of = {
        "symbol_share": ("n_symbols", "word_chars"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "word_length": ("word_chars", "n_words"),
    }[name]
    return F.coalesce(F.try_divide(m[over], m[of]), F.lit(0.0))


def stratum(m: Column) -> Column:
    """Number of the length stratum of a document."""
    return sum(((m["n_words"] >= least).cast("int") for least in STRATA[1:]), F.lit(0))


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for ``x >= 1`` (Stirling's series)."""
    y = x + 7
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum((F.log(x + k) for k in range(1, 7)), F.log(x))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Chance of ``k`` or fewer hits in ``n`` draws of chance ``p``; 1 where
    ``k`` is not below the expected number.

    Sums downwards from ``k``. Terms beyond the first ``20 * sqrt(n) + 100``
    are too small to change a double.
    """
    first = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.sequence(F.lit(0), F.least(k, (20 * F.sqrt(n) + 100).cast("long")).cast("int"))
    start = F.struct(F.lit(0.0).alias("total"), F.lit(1.0).alias("term"))
    step = lambda a, i: F.struct((a["total"] + a["term"]).alias("total"), (a["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"))
    return F.when(k < n * p, F.exp(first) * F.aggregate(terms, start, step)["total"]).otherwise(1.0)


def joined_strata(sizes: Sequence[int], least: int) -> list[int]:
    """The group of each stratum, where neighbours are joined until every group
    has ``least`` good labels, or all strata are one group."""
    groups, held = [], 0
    for size in sizes:
        groups.append(groups[-1] + (held >= least) if groups else 0)
        held = size + (held if held < least else 0)
    return [min(g, groups[-1] - 1) for g in groups] if held < least and groups[-1] else groups


def choose_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = FALSE_REJECTIONS, error: float = ERROR) -> dict[tuple[int, str], float]:
    """The strictest safe cutoff per stratum and rule, where there is one.

    ``measured`` has the column ``measures`` (:func:`text_measures`); ``labels`` says
    which ``doc_id`` are good (``quality`` 1). All labelled rows are used. The
    result has at most strata times rules entries; a warning names each rule that
    is off and the texts it is off for.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    held = measured.join(good.select("doc_id"), "doc_id", "left_semi").where(~base_failed(F.col("measures")))
    tried = [(rule, cutoff) for rule, cutoffs in CUTOFFS.items() for cutoff in cutoffs]
    counts = held.groupBy(stratum(F.col("measures")).alias("stratum")).agg(
        F.count("*").alias("n"),
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(float(c)).alias("cutoff"), F.count_if(measure(F.col("measures"), r) > c).alias("k")) for r, c in tried]).alias("tests"),
    )
    counts = stored(counts, "label-counts")
    found = {r["stratum"]: r["n"] for r in counts.select("stratum", "n").collect()}
    sizes = [found.get(number, 0) for number in range(len(STRATA))]
    chance = error / (len(tried) * len(STRATA))
    # With fewer good labels, not even a cutoff that rejects none of them passes the test.
    groups = joined_strata(sizes, math.ceil(math.log(chance) / math.log1p(-limit)))
    group = F.get(F.array(*map(F.lit, groups)), F.col("stratum")).alias("group")
    tests = counts.select(group, "n", F.inline("tests")).groupBy("group", "rule", "cutoff").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    safe = binomial_tail(F.col("k"), F.col("n"), limit) <= chance
    chosen = {(r["group"], r["rule"]): r["cutoff"] for r in tests.where(safe).groupBy("group", "rule").agg(F.min("cutoff").alias("cutoff")).collect()}
    for number, rule in ((n, r) for n in range(len(STRATA)) for r in CUTOFFS if (groups[n], r) not in chosen):
        log.warning("%s is off for texts of %d words and more, up to the next stratum: no cutoff is safe by %d good labels", rule, STRATA[number], sum(s for s, g in zip(sizes, groups) if g == groups[number]))
    return {(n, rule): chosen[g, rule] for n, g in enumerate(groups) for rule in CUTOFFS if (g, rule) in chosen}


def passes(measures: Column, cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether a document passes the fixed rules and the chosen cutoffs."""

    def verdict(m: Column) -> Column:
        failed = base_failed(m)
        for (number, rule), cutoff in sorted(cutoffs.items()):
            failed = failed | ((stratum(m) == number) & (measure(m, rule) > cutoff))
        return ~failed

    return let(measures, verdict)


def measured_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``measures`` of all documents, stored for several uses."""
    return stored(docs.select("doc_id", text_measures(F.col("text")).alias("measures")), "text-measures")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns.

    Null and empty texts have no words and fail. Repeated rows get the same
    verdict; without labels only the fixed rules reject. The rows are stored
    with their measures, which cost far more to work out than to read again.
    """
    rows = stored(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text_measures(docs["text"]).alias("measures")), "measured-rows")
    cutoffs = choose_cutoffs(rows.select("row.doc_id", "measures"), labels)
    return rows.where(passes(F.col("measures"), cutoffs)).select("row.*")


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs from the labels."""
    measured = measured_documents(read_table(spark, base_dir, "documents"))
    cutoffs = choose_cutoffs(measured, read_table(spark, base_dir, "labels"))
    counts = [F.col(f"measures.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return measured.select(
        "doc_id", *counts, base_failed(F.col("measures")).alias("base_failed"), passes(F.col("measures"), cutoffs).alias("kept")
    )
