"""Find credentials in documents with a trigram index and regular expressions.

From each rule's expression follows a Boolean query: the three-letter fragments
that any match contains.  The index holds one bit per row and fragment, aligned
with the rows, so that intersecting the posting lists of a rule is a bitwise
comparison and moves no data.  Only candidates are searched with the expression.
A rule without mandatory fragments searches every text.  All work is done by
built-in column functions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_scan


class Rule(NamedTuple):
    """A kind of secret; matches whose ``group`` is shorter than ``shortest`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # The runs of 32 or more are the longest runs of any length, less the short ones.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"(ghp_|gho_|ghu_|ghs_|ghr_)[A-Za-z0-9]{36,}"),
    Rule("chat", r"(xoxb-|xoxa-|xoxp-|xoxr-|xoxs-)[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
FOUND = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _literals(parts) -> list[str]:
    """What every match spells, one text per alternative, with a line break for anything variable."""
    texts = [""]
    for kind, value in parts:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "SUBPATTERN":
            more = _literals(value[-1])
        elif name == "BRANCH":
            more = [t for branch in value[1] for t in _literals(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
            more = [t + "\n" for t in _literals(value[2])]
        else:
            more = ["\n"]
        texts = [t + m for t in texts for m in more]
    return texts


def trigram_query(pattern: str) -> list[set[str]]:
    """Lower-case trigrams of which one whole set occurs in every text that matches; empty if nothing is mandatory."""
    sets = []
    for text in _literals(re._parser.parse(pattern)):
        runs = text.lower().split("\n")
        sets.append({run[i : i + 3] for run in runs for i in range(len(run) - 2)})
    return sets if all(sets) else []


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Code point positions of a rule's matches, from the lengths of the matches and of the text between them."""
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    lengths = F.arrays_zip(
        F.transform(F.slice(between, 1, F.size(whole)), lambda t: F.length(t).cast("long")).alias("gap"),
        F.transform(whole, lambda t: F.length(t).cast("long")).alias("length"),
        F.transform(value, lambda t: F.length(t)).alias("value"),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(FOUND).alias("found"))

    def add(state: Column, m: Column) -> Column:
        begin, end = state["at"] + m["gap"], state["at"] + m["gap"] + m["length"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(m["value"] >= rule.shortest, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    return F.aggregate(lengths, start, add, lambda state: state["found"])


def find_secrets(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to the documents: the spans of all rules, by start and then in the order of the rules.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and the
    rule's ``rank``.  Matches of one rule do not overlap; those of different rules
    may.  A null or empty text has no spans; repeated rows are each answered.  A
    column that is already named ``secrets`` or ``secret_index`` is replaced.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({gram for query in queries for grams in query for gram in grams})
    if len(trigrams) > 63:
        raise ValueError("the rules need more than 63 trigrams; search them in two groups")
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    folded = F.lower(content)
    bits = [F.when(F.contains(folded, F.lit(gram)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, gram in enumerate(trigrams)]
    index = bits[0] if bits else F.lit(0).cast("long")
    for bit in bits[1:]:
        index = index.bitwiseOR(bit)
    found = []
    for rank, (rule, query) in enumerate(zip(rules, queries)):
        masks = [sum(1 << trigrams.index(gram) for gram in grams) for grams in query]
        candidate = content.rlike(rule.pattern)
        if masks:
            posted = F.lit(False)
            for mask in masks:
                posted = posted | (F.col("secret_index").bitwiseAND(F.lit(mask)) == mask)
            candidate = posted
        found.append(F.when(candidate, _spans(content, rule, rank)).otherwise(F.array().cast(FOUND)))
    indexed = documents.withColumn("secret_index", index)
    return indexed.withColumn("secrets", F.array_sort(F.concat(*found))).drop("secret_index")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(table_scan(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    # The spans are kept as one value, so that no digest repeats the search.
    found = found.select(F.inline(F.array(F.struct("doc_id", "secrets"))))
    return found.select(
        "doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
