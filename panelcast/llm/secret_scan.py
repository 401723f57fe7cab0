"""Find secrets in texts with regular expressions, through an index of trigrams.

Each rule's expression yields a Boolean query: the trigrams that any text it matches must
hold, as alternatives of sets. The inverted index lists the documents of every trigram
that some query asks for. Intersecting those lists gives a rule's candidates, and only
they are searched with its expression. A rule without mandatory trigrams searches all.
"""

from __future__ import annotations

from functools import reduce
from re import _constants as C
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.staging import parquet_stage, stage_dir


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the group whose length counts
    least: int = 1  # shorter matches are dropped


# Rules whose findings are counted for each document.
BASE = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Further well-known formats: private keys, tokens of code hosts and chat services, signed web tokens.
MORE = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{30,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
)
RULES = BASE + MORE
GAP = "\0"  # stands for text that the expression does not fix
PART = 128  # matches of a text whose places are added up at a time
MOST = 32   # alternatives of a query; beyond, a part counts as not fixed


def _texts(items) -> set[str]:
    """What a parsed expression may match, as alternatives of fixed text and gaps."""
    out = {""}
    for op, value in items:
        if op is C.LITERAL:
            part = {chr(value)}
        elif op is C.IN and len(value) <= 8 and all(o is C.LITERAL for o, _ in value):
            part = {chr(v) for _, v in value}
        elif op is C.SUBPATTERN:
            part = _texts(value[-1])
        elif op is C.BRANCH:
            part = set().union(*map(_texts, value[1]))
        elif op is C.MAX_REPEAT and value[:2] == (0, 1):
            part = {""} | _texts(value[2])
        elif op is C.MAX_REPEAT and value[0]:
            part = {t + GAP for t in _texts(value[2])}
        else:
            part = {GAP}
        joined = {a + b for a in out for b in part}
        out = joined if len(joined) <= MOST else {a + GAP for a in out}
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which any matching text holds in full; empty if none is mandatory."""
    sets = {frozenset(part[i:i + 3].lower() for part in text.split(GAP) for i in range(len(part) - 2))
            for text in _texts(_parser.parse(pattern))}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted) if all(sets) else []


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, doc_id) of ``docs(doc_id, text)`` for the given lower-case trigrams."""
    lower = docs.select("doc_id", F.lower("text").alias("_lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc_id, kinds): the kinds of the rules whose query a document satisfies, where there are any.

    Lists are intersected document by document: partial aggregation merges a document's
    entries, at most one for each indexed trigram, so no list is gathered in one place.
    """
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    has = lambda s: F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(s))))) == len(s)
    kinds = [F.when(reduce(Column.__or__, map(has, query)), F.lit(kind)) for kind, query in queries.items() if query]
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _spans(found: Column, text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches as an array of (start, rank, end, kind) in code points; ``found`` says whether there are any.

    Places follow from the lengths of the matches and of the text between them.
    """
    match = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else match
    sizes = F.zip_with(match, value, lambda m, v: F.struct(F.length(m).alias("width"), F.length(v).alias("size")))
    steps = F.zip_with(sizes, F.split(text, rule.pattern, -1), lambda s, between: F.struct(
        F.length(between).alias("gap"), F.coalesce(s["width"], F.lit(0)).alias("width"), s["size"].alias("size")))
    # Appending copies an array, so the matches are added up in parts: first the parts' own starts, then their spans.
    parts = F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(PART)), lambda i: F.slice(steps, i, PART))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add_part(done: Column, part: Column) -> Column:
        size = F.aggregate(part, F.lit(0), lambda at, step: at + step["gap"] + step["width"])
        return F.struct((done["at"] + size).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["width"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(step["size"] >= rule.least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    starts = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
                         add_part, lambda done: done["starts"])
    spans = F.zip_with(parts, starts, lambda part, at: F.aggregate(
        part, F.struct(at.alias("at"), none.alias("spans")), add, lambda done: done["spans"]))
    return F.when(found, F.flatten(spans)).otherwise(none)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id and spans, an array of (start, rank, end, kind).

    A rule's matches are the leftmost that do not overlap; too short ones are dropped. Spans
    are ordered by start and then by the rule's rank. A null or empty text has none.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for query in queries.values() for s in query for t in s})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chosen = candidates(trigram_index(texts, trigrams), queries).withColumnRenamed("doc_id", "_id")
    # Written first, so that Spark knows its size and can bring a short list to the texts instead of shuffling them.
    chosen = parquet_stage(chosen, stage_dir(docs.sparkSession, "secret-candidates"))
    searched = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    text = F.col("text")
    hit = lambda r: (F.array_contains("kinds", r.kind) if queries[r.kind] else F.lit(True)) & F.rlike(text, F.lit(r.pattern))
    return searched.select("doc_id", F.array_sort(F.concat(*[_spans(hit(r), text, r, i) for i, r in enumerate(rules)])).alias("spans"))


def written_out(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts and a checksum for the base rules, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE))
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE)],
        F.sha2(written_out(base), 256).alias("base_sha256"), written_out(F.col("spans")).alias("spans"))
