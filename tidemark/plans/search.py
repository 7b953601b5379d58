"""Ranked search over compliance guidance notes, scored by BM25.

Tokens are the lower-cased body split at every character that is not a
Unicode letter or decimal digit.  The score of a document is Okapi BM25
(Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.75:

    sum over query terms t in the document of
        idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)),
    idf(t) = ln(1 + (N - n_t + 0.5) / (n_t + 0.5))

The work is row-local: each document's token array yields its length and
the count of each (distinct) query term, so nothing but a handful of
numbers per document is aggregated; corpus statistics (N, avgdl, n_t) are
one global aggregate, fed back as a single scalar subquery.  The top k is a
bounded top-k, never a full sort.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import table_scan

K1 = 1.2
B = 0.75
# Separators: any character that is not a Unicode letter or decimal digit.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}]+"
EXCERPT_CHARS = 240

QUERY = "suspicious activity report threshold"
TAG = "AML"
K = 10


def query_terms(query: str) -> list[str]:
    """Distinct tokens of the query, in first-seen order."""
    terms: list[str] = []
    for t in "".join(c if c.isalpha() or c.isdecimal() else " " for c in query.lower()).split(" "):
        if t and t not in terms:
            terms.append(t)
    return terms


def tokens(col: str) -> F.Column:
    """The token array of a text column (empty strings removed)."""
    return F.array_remove(F.split(F.lower(F.col(col)), TOKEN_SEPARATOR), "")


def term_count(token_array: str, term: str) -> F.Column:
    """How often ``term`` occurs in a token array."""
    return F.size(token_array) - F.size(F.array_remove(token_array, term))


def search_documents(
    docs: DataFrame,
    query: str,
    tag: str | None = None,
    k: int = 10,
    text_col: str = "body",
    tag_col: str = "regulation",
) -> DataFrame:
    """The ``k`` best documents for ``query``, optionally within one tag."""
    terms = query_terms(query)
    if not terms:
        raise ValueError("the query has no terms")
    corpus = docs if tag is None else docs.filter(F.col(tag_col) == F.lit(tag))
    per_doc = corpus.select("*", tokens(text_col).alias("_tokens")).select(
        "*",
        F.size("_tokens").alias("_dl"),
        *[term_count("_tokens", t).alias(f"_tf{i}") for i, t in enumerate(terms)],
    ).drop("_tokens")
    stats = per_doc.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.avg("_dl").alias("avgdl"),
            *[F.count_if(F.col(f"_tf{i}") > 0).alias(f"df{i}") for i in range(len(terms))],
        )
    ).scalar()
    n, avgdl = stats.getField("n"), stats.getField("avgdl")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("_dl") / avgdl)
    parts = []
    for i in range(len(terms)):
        tf, df = F.col(f"_tf{i}"), stats.getField(f"df{i}")
        idf = F.log(1 + (n - df + 0.5) / (df + 0.5))
        parts.append(F.when(tf > 0, idf * tf * (K1 + 1) / (tf + norm)).otherwise(F.lit(0.0)))
    matched = reduce(or_, [F.col(f"_tf{i}") > 0 for i in range(len(terms))])
    scored = per_doc.filter(matched).withColumn("score", reduce(add, parts))
    top = scored.orderBy(F.col("score").desc(), F.col("doc_id").asc()).limit(k)
    lowered = F.lower(F.col(text_col))
    hits = [F.when(F.locate(t, lowered) > 0, F.locate(t, lowered)) for t in terms]
    first_hit = F.coalesce(hits[0] if len(hits) == 1 else F.least(*hits), F.lit(1))
    excerpt = F.trim(
        F.regexp_replace(
            F.substring(F.col(text_col), F.greatest(F.lit(1), first_hit - 60), EXCERPT_CHARS), r"\s+", " "
        )
    )
    ranked = top.select(
        F.row_number().over(_rank_window()).cast("int").alias("search_rank"),
        "doc_id",
        tag_col,
        "title",
        "score",
        excerpt.alias("excerpt"),
    )
    return ranked


def _rank_window() -> Window:
    # Numbering runs over the k rows kept, in one partition.
    return Window.orderBy(F.col("score").desc(), F.col("doc_id").asc())


def run_search_compliance_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_documents(table_scan(spark, tables_dir, "compliance_docs"), QUERY, TAG, K)


# --------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect), without the excerpt
# --------------------------------------------------------------------------


def bm25_sql(query: str, tag: str | None, k: int) -> str:
    terms = ", ".join(f"'{t}'" for t in query_terms(query))
    where = f"WHERE regulation = '{tag}'" if tag is not None else ""
    return f"""
WITH corpus AS (SELECT doc_id, regulation, title, body FROM compliance_docs {where}),
toks AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(body), '{TOKEN_SEPARATOR}'), lambda x: x <> '') AS t FROM corpus),
dl AS (SELECT doc_id, len(t) AS dl FROM toks),
tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(t) AS term FROM toks) WHERE term IN ({terms}) GROUP BY ALL),
n AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM dl),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
scores AS (
  SELECT tf.doc_id, sum(ln(1 + (n.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * {K1 + 1}
         / (tf.tf + {K1} * ({1 - B} + {B} * dl.dl / n.avgdl))) AS score
  FROM tf JOIN df USING (term) JOIN dl USING (doc_id), n GROUP BY tf.doc_id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id) AS INTEGER) AS search_rank,
  doc_id, regulation, title, score
FROM scores JOIN corpus USING (doc_id)
ORDER BY search_rank LIMIT {k}
"""


SEARCH_COMPLIANCE_DOCS_SQL = bm25_sql(QUERY, TAG, K)
