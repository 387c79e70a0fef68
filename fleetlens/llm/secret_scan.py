"""Secrets in texts: candidates from a trigram index, then confirmed by the rules' patterns."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if its ``group`` has ``least`` characters or more.

    The pattern has to mean the same in Python and in Java.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0


#: Passwords and tokens that are assigned, cloud access keys, long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
#: Private keys, and tokens with a prefix that names their issuer.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 36),
)

#: So many spellings of one stretch of a pattern are followed at most; a stretch with more is cut in two.
SPELLINGS = 16

Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` contains, in lower case.

    The result is a list of conditions, all of which hold; each is a list of
    trigram sets, one of which is present.  An empty list promises nothing.
    """
    conditions: Query = []
    spelled = _sequence(regex_parser.parse(pattern), conditions)
    _close(spelled, conditions)
    return conditions


def _sequence(items, conditions: Query) -> set[str]:
    """The spellings of the last stretch; stretches that ended before it go to ``conditions``."""
    run = {""}
    for item in items:
        spellings, ends = _spellings(item)
        if spellings is None or len(run) * len(spellings) > SPELLINGS:
            _close(run, conditions)
            run = {""}
        if spellings is None:
            continue
        run = {a + b for a, b in product(run, spellings)} if len(spellings) <= SPELLINGS else {""}
        if ends:
            _close(run, conditions)
            run = {""}
    return run


def _spellings(item) -> tuple[set[str] | None, bool]:
    """All strings that a part of a pattern can match, or None; and whether more of them may follow."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value).lower()}, False
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}, False
    if kind == "SUBPATTERN":
        return _exact(value[-1])
    if kind == "BRANCH":
        branches = [_exact(b) for b in value[1]]
        if all(s is not None and not ends for s, ends in branches):
            return set().union(*(s for s, _ in branches)), False
    if kind == "MAX_REPEAT":
        low, high, inner = value
        spellings, ends = _exact(inner)
        if spellings is not None and not ends:
            if (low, high) == (0, 1):
                return spellings | {""}, False
            if low == 1:
                return spellings, True
            if low == high and len(spellings) == 1:
                return {s * low for s in spellings}, False
    return None, True


def _exact(items) -> tuple[set[str] | None, bool]:
    run = {""}
    for item in items:
        spellings, ends = _spellings(item)
        if spellings is None or ends or len(run) * len(spellings) > SPELLINGS:
            return None, True
        run = {a + b for a, b in product(run, spellings)}
    return run, False


def _close(run: set[str], conditions: Query) -> None:
    alternatives = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
    if frozenset() not in alternatives:
        conditions.append(sorted(alternatives, key=sorted))


def postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index: ``trigram, doc_id`` for each of the ``trigrams`` that a text has in lower case."""
    text = F.lower(F.col(text_col))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t))
    return docs.select(F.explode(present).alias("trigram"), F.col(id_col).alias("doc_id"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``doc_id, kinds``: the documents in which some of the ``queries`` hold, and which of them.

    The posting lists are intersected by grouping them by document, so that a
    frequent trigram's list is never in one place.
    """
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("present"))
    kinds = [F.when(_holds(query), F.lit(kind)) for kind, query in queries.items()]
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _holds(query: Query) -> Column:
    result = F.lit(True)
    for alternatives in query:
        found = F.lit(False)
        for trigrams in alternatives:
            wanted = F.array(*map(F.lit, sorted(trigrams)))
            found = found | (F.size(F.array_except(wanted, F.col("present"))) == 0)
        result = result & found
    return result


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: an array of ``start, rule, kind, end``, by start and then by rule.

    The spans of a rule are its leftmost matches that do not overlap, in code
    points and with exclusive ends.  Each rule's pattern gives a Boolean query
    over trigrams (:func:`trigram_query`).  Only texts for which the index
    answers it are searched for the rule; a rule whose matches need no trigram
    is tried on every text.  A missing or empty text has no spans.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    tried = docs.withColumn("kinds", F.array().cast("array<string>"))
    if queries:
        trigrams = sorted({t for query in queries.values() for any_of in query for all_of in any_of for t in all_of})
        found = candidates(postings(docs, trigrams), queries).withColumnRenamed("doc_id", "found_id")
        tried = docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left")
    spans = [F.when(F.array_contains("kinds", rule.kind) if rule.kind in queries else F.rlike("text", F.lit(rule.pattern)),
                    _spans(F.col("text"), rule, number)) for number, rule in enumerate(rules)]
    return tried.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("spans"))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    r"""The rule's spans in a text.

    ``\G`` ties each match to the end of the one before.  So the matches and
    the gaps before them cover the text without a break, and their lengths add
    up to the positions.
    """
    cover = F.lit(rf"\G((?s:.*?))(?:{rule.pattern})")
    gaps, covered = F.regexp_extract_all(text, cover, F.lit(1)), F.regexp_extract_all(text, cover, F.lit(0))
    none = F.array().cast("array<struct<start: int, rule: int, kind: string, end: int, match: string>>")
    steps = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), covered.alias("all")), F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, piece: F.struct(
            (done["at"] + F.length(piece["all"])).alias("at"),
            F.array_append(done["spans"], F.struct(
                (done["at"] + F.length(piece["gap"])).alias("start"), F.lit(number).alias("rule"),
                F.lit(rule.kind).alias("kind"), (done["at"] + F.length(piece["all"])).alias("end"),
                F.substring(piece["all"], F.length(piece["gap"]) + 1, F.length(piece["all"])).alias("match"))).alias("spans")),
        lambda done: done["spans"])
    enough = F.filter(steps, lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(enough, lambda s: F.struct(s["start"].alias("start"), s["rule"].alias("rule"),
                                                  s["kind"].alias("kind"), s["end"].alias("end")))
