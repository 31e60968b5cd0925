"""Secrets in texts, with weak candidates confirmed by what stands near them.

Some secrets show by their form: assigned passwords and tokens, access key
identifiers and long hexadecimal runs. Others are credentials in several
parts, each of which looks like ordinary text: an account name, an unlabelled
key and the address they belong to. Those parts are joined by document and
distance, and one is reported only if its complement lies within the scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.sources.tables import read_table

#: Distance in code points within which parts of one credential are linked.
SCOPE = 200
#: Kinds reported by themselves, in the order of equal starts: pattern, the
#: group that must be long enough, and its least length.
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Kinds reported only next to their complement.
WEAK = {
    "account": r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"(?i:https?|ftp|jdbc:[a-z]+)://[A-Za-z0-9.-]+(?::[0-9]+)?",
}
#: What each kind can be in a credential: who, by what secret, and where.
ROLES = {"assign": "secret", "access": "who", "hex": "secret", "account": "who", "key": "secret", "endpoint": "where"}
#: Roles that must be near a weak kind.
NEEDS = {"account": ["secret"], "key": ["who"], "endpoint": ["who", "secret"]}
KINDS = [*STRONG, *WEAK]
#: Matches whose places are added up together.
RUN = 256


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches of ``pattern`` from left to right: start, kind number and end.

    Positions count code points. They are the running lengths of what lies
    between the matches and of the matches.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.zip_with(matches, tested, lambda m, t: F.struct(F.length(m).alias("length"), F.length(t).alias("tested")))
    parts = F.zip_with(parts, F.slice(between, F.lit(1), F.size(matches)), lambda p, b: F.struct(F.length(b).alias("gap"), p["length"].alias("length"), p["tested"].alias("tested")))
    span = lambda start, end: F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.cast("int").alias("end"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("out"))
    # Each step copies the list so far, so long lists are built run by run.
    cut = lambda p: F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / RUN).cast("int")), lambda i: F.slice(p, i * RUN + 1, F.lit(RUN)))
    runs = F.transform(F.flatten(F.transform(F.array(parts), cut)), lambda run: F.aggregate(
        run,
        begin,
        lambda a, p: F.struct(
            (a["at"] + p["gap"] + p["length"]).alias("at"),
            F.when(p["tested"] >= least, F.concat(a["out"], F.array(span(a["at"] + p["gap"], a["at"] + p["gap"] + p["length"])))).otherwise(a["out"]).alias("out"),
        ),
    ))
    found = F.flatten(F.aggregate(
        runs,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,kind:int,end:int>>>").alias("out")),
        lambda a, run: F.struct(
            (a["at"] + run["at"]).alias("at"),
            F.concat(a["out"], F.array(F.transform(run["out"], lambda s: span(a["at"] + s["start"], a["at"] + s["end"])))).alias("out"),
        ),
        lambda a: a["out"],
    ))
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(none)


def linked(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``row`` and ``weak``: the weak spans whose complements lie in the scope.

    An interval join: texts are cut into stretches as long as the scope. Each
    part stands in all stretches that it touches, and each weak span looks in
    all that its surroundings touch, so a document's spans are never all paired
    with each other. Two parts meet only in the first stretch they share.
    """
    parts = found.select("row", F.inline(F.concat("strong", "weak")))
    role = F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("kind") + 1)
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    near = parts.select("row", role.alias("role"), F.col("start").alias("other_start"), F.col("end").alias("other_end"), first.alias("other_first"), F.explode(F.sequence(first, last)).alias("stretch"))
    weak = parts.where(F.col("kind") >= len(STRONG)).withColumn("first", first - 1).withColumn("stretch", F.explode(F.sequence(first - 1, last + 1)))
    close = (F.col("other_start") - F.col("end") <= scope) & (F.col("start") - F.col("other_end") <= scope)
    once = F.col("stretch") == F.greatest("first", "other_first")
    roles = weak.join(near, ["row", "stretch"]).where(close & once).groupBy("row", "start", "kind", "end").agg(F.collect_set("role").alias("roles"))
    needs = F.element_at(F.array(*[F.array(*map(F.lit, NEEDS.get(k, []))).cast("array<string>") for k in KINDS]), F.col("kind") + 1)
    complete = roles.where(F.size(F.array_except(needs, "roles")) == 0)
    return complete.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("weak"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans of secrets in every text.

    Returns ``doc_id``, ``strong`` (secrets by form) and ``spans`` (these and
    the linked parts), arrays of ``start``, ``kind`` (number in ``KINDS``) and
    ``end`` in text order. A weak part that overlaps a strong span is left
    out. Null and empty texts have no spans; each repeated row is searched for
    itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = F.sort_array(F.concat(*[spans(text, kind, *rule) for kind, rule in STRONG.items()]))
    weak = F.concat(*[spans(text, kind, pattern) for kind, pattern in WEAK.items()])
    found = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), strong.alias("strong"), weak.alias("weak")), "secret-parts")
    apart = F.filter("weak", lambda w: ~F.exists("strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    found = found.withColumn("weak", apart)
    confirmed = linked(found.where(F.size("weak") > 0), scope).withColumnRenamed("weak", "confirmed")
    every = F.sort_array(F.concat("strong", F.coalesce("confirmed", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return found.join(confirmed, "row", "left").select("doc_id", "strong", every.alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    count = lambda number: F.size(F.filter("strong", lambda s: s["kind"] == number)).cast("long")
    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(STRONG)]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("strong")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
