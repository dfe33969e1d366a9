"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression. The character triples that every match must
contain are derived from it as a Boolean query, and only those triples are
indexed. Intersecting their postings gives the documents a rule can match at
all, and the expression then runs on these alone. A rule without mandatory
triples reads every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.spans import count_of, listed, matches

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    Rule("assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: F.length(m) >= 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
]


def _strings(node: tuple) -> set[str] | None:
    """All strings a part of an expression matches, if they are few; else None."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(c) for _, c in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        ways = [_joined(way) for way in value[1]]
        return None if None in ways else set().union(*ways)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        once = _joined(value[2])
        return None if once is None else once | {""}
    return None


def _joined(nodes: Iterable[tuple]) -> set[str] | None:
    out = {""}
    for node in nodes:
        own = _strings(node)
        if own is None or len(own) * len(out) > MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, own)}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Mandatory trigrams, in lower case: of every clause, one alternative must be there whole.

    A clause comes from each stretch of the expression that matches only a few
    strings, all of three characters or more. No clause means no condition.
    """
    clauses, run = [], {""}
    for node in [*regex.parse(pattern), (None, None)]:
        own = _strings(node) if node[0] else None
        if own is not None and len(own) * len(run) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, own)}
            continue
        if min(map(len, run)) >= 3:
            ways = {frozenset(s.lower()[i:i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append(sorted((w for w in ways if not any(other < w for other in ways)), key=sorted))
        run = own if own is not None else {""}
    return clauses


def postings(docs: DataFrame, trigrams: list[str], key: str, text: str) -> DataFrame:
    """The inverted index: a row for each of the ``trigrams`` and document that holds it."""
    lower = docs.select(F.col(key).alias("id"), F.lower(text).alias("lower"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda gram: F.contains(F.col("lower"), gram))
    return lower.select("id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: list[Rule], key: str, text: str) -> DataFrame:
    """``id`` and ``rules``: which rules' trigram queries each document meets."""
    terms = [(gram, rule.name, clause, way, 1 << bit, (1 << len(grams)) - 1)
             for rule in rules for clause, ways in enumerate(trigram_query(rule.pattern))
             for way, grams in enumerate(ways) for bit, gram in enumerate(sorted(grams))]
    query = docs.sparkSession.createDataFrame(
        terms, "trigram string, rule string, clause int, way int, bit bigint, whole bigint")
    clauses = F.create_map(*[F.lit(x) for rule in rules for x in (rule.name, len(trigram_query(rule.pattern)))])
    index = postings(docs, sorted({t[0] for t in terms}), key, text)
    ways = index.join(F.broadcast(query), "trigram").groupBy("id", "rule", "clause", "way", "whole").agg(
        F.bit_or("bit").alias("held"))
    met = ways.where("held = whole").groupBy("id", "rule").agg(F.collect_set("clause").alias("met"))
    return met.where(F.size("met") == clauses[F.col("rule")]).groupBy("id").agg(F.collect_set("rule").alias("rules"))


def with_secrets(docs: DataFrame, rules: list[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans of all secrets in each whole text; empty for NULL."""
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    able = candidates(docs, indexed, key, text).withColumnsRenamed({"id": "_id", "rules": "_rules"})
    marked = docs.join(able.hint("shuffle_hash"), F.col(key).eqNullSafe(F.col("_id")), "left")
    spans = [matches(F.col(text), rule.pattern, rule.name, rule.valid,
                     F.array_contains("_rules", rule.name) if rule in indexed else None) for rule in rules]
    return marked.withColumn("secrets", F.concat(*spans)).drop("_id", "_rules")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs)
    base = ["assign", "access", "hex"]
    own = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *[count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(own, base), 256).alias("base_sha256"),
                        listed(F.col("secrets"), [rule.name for rule in RULES]).alias("spans"))
