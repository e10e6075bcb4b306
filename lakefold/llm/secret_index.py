"""Secrets in texts, found through an inverted index of trigrams.

Every rule's regular expression says which character triples a match must contain. The index holds, for each triple
that any rule asks for, the documents that have it. Intersecting these postings leaves few candidates for a rule, and
only they are searched with its expression. A rule that has to contain no triple is searched for everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as C
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefold.sinks.staging import stage
from lakefold.sources.lake import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern`, leftmost and not overlapping, whose `group` has `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE = 3  # the first rules, which the digest covers

#: Most strings that a part of an expression is written out as.
WRITTEN_OUT = 64
#: Matches of a text that are walked through together.
PART = 256


def _strings(node) -> set[str] | None:
    """All strings that one parsed item matches, in lower case; None if there are too many."""
    op, value = node
    if op is C.LITERAL:
        return {chr(value).lower()}
    if op is C.IN and all(o is C.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if op is C.SUBPATTERN:
        return _joined(value[-1])
    if op is C.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if op is C.MAX_REPEAT and value[1] != C.MAXREPEAT and value[1] <= 8:
        once = _joined(value[2])
        if once is not None and len(once) ** value[1] <= WRITTEN_OUT:
            return {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
    return None


def _joined(items) -> set[str] | None:
    whole = {""}
    for node in items:
        part = _strings(node)
        if part is None or len(whole) * len(part) > WRITTEN_OUT:
            return None
        whole = {a + b for a in whole for b in part}
    return whole


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a match's lower-cased text must contain: all of the clauses, each by one of its sets of trigrams.

    An empty list means that no trigram is sure to occur.
    """
    clauses, run = [], {""}

    def close():
        if min(map(len, run)) >= 3:
            sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))

    for node in _parser.parse(pattern):
        part = _strings(node)
        if part is None or len(run) * len(part) > WRITTEN_OUT:
            close()
            run = {""} if part is None else part
        else:
            run = {a + b for a in run for b in part}
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """`(trigram, row_key)`: the inverted index of `docs` (`row_key, text`) for these trigrams."""
    low = F.lower("text")
    found = F.array_compact(F.array(*(F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("row_key", F.explode(found).alias("trigram")).select("trigram", "row_key")


def candidates(postings: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """`(row_key, kinds)`: for each document the rules whose whole trigram query its postings meet."""
    terms = [(kind, c, s, t, len(chosen), len(query)) for kind, query in queries.items()
             for c, clause in enumerate(query) for s, chosen in enumerate(clause) for t in sorted(chosen)]
    wanted = postings.sparkSession.createDataFrame(
        terms, "kind string, clause int, choice int, trigram string, trigrams int, clauses int")
    return (postings.join(F.broadcast(wanted), "trigram")
            .groupBy("row_key", "kind", "clauses", "clause", "choice", "trigrams")
            .agg(F.count_distinct("trigram").alias("n")).where("n = trigrams")
            .groupBy("row_key", "kind", "clauses").agg(F.count_distinct("clause").alias("n")).where("n = clauses")
            .groupBy("row_key").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end) in code points of a rule's matches."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(state, x):
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["hit"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(F.char_length(x["value"]) >= rule.least, F.array_append(state["out"], span))
                        .otherwise(state["out"]).alias("out"))

    # Appending copies an array, so matches are walked through in short parts, each from its own beginning, and the parts
    # are then moved to where the ones before them end. The work stays in proportion to the matches.
    def in_parts(matches):
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / PART).cast("int")), lambda k: F.aggregate(
            F.slice(matches, k * PART + 1, PART), F.struct(F.lit(0).alias("at"), none.alias("out")), add))

    def moved(parts):
        begins = F.aggregate(parts, F.array(F.lit(0)), lambda ends, p: F.array_append(ends, F.element_at(ends, -1) + p["at"]))
        return F.flatten(F.zip_with(parts, begins, lambda p, begin: F.transform(
            F.coalesce(p["out"], none), lambda s: F.struct((s["start"] + begin).alias("start"), s["kind"].alias("kind"),
                                                           (s["end"] + begin).alias("end")))))

    def once(value, use):
        """`use(value)`, with the value computed once and not for each element that a function in `use` visits."""
        return F.transform(F.array(value), use)[0]

    spans = once(found, lambda matches: once(in_parts(matches), moved))
    return F.when(F.rlike(text, pattern), spans).otherwise(none)


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """`doc_id, spans` for every row: an array of (start, kind, end), ordered by start, then by the order of `rules`.

    `kind` is the rule's place in `rules`. Offsets count code points, the end is exclusive. A null text counts as
    empty and has no spans. Null ids and repeated rows are searched like any other. An empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for chosen in clause for t in chosen})
    if queries:
        postings = stage(trigram_postings(rows.select("row_key", "text"), trigrams), "trigram-postings")
        rows = rows.join(stage(candidates(postings, queries), "secret-candidates"), "row_key", "left")
    else:
        rows = rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = [_spans(F.col("text"), r, i) if r.kind not in queries else
             F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r, i)).otherwise(none)
             for i, r in enumerate(rules)]
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def document_secrets(spark: SparkSession, corpus: str) -> DataFrame:
    """Secrets of all documents: counts and a digest of the base kinds, and the places of all kinds."""
    found = secret_spans(read_table(spark, corpus, "documents"))
    names = F.array(*(F.lit(r.kind) for r in RULES))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{RULES[kind].kind}")

    return found.select("doc_id", *map(count, range(BASE)),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] < BASE)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
