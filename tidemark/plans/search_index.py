"""A stored search index over guidance notes, and the searches it answers.

The index holds one posting for each token of each document, sorted by token, so a
search reads only the row groups that hold its own tokens.  Scores are those of
:mod:`tidemark.plans.search`.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.search import K1, TOKEN_SEPARATOR, B, query_terms, tokens
from tidemark.session import new_work_dir
from tidemark.sinks.storage import materialize, read_table
from tidemark.sources.tables import table_scan

POSTINGS = "search_postings"
TERMS = "search_terms"
CORPUS = "search_corpus"
RELATED = 10

# Documents that a task scores against up to so many searches, of which it takes some at a time.
BLOCK_DOCUMENTS = 4096
BLOCK_SEARCHES = 32768
SEARCHES_AT_ONCE = 256


def build_index(docs: DataFrame, store: str, text_col: str = "body") -> None:
    """Store the postings, the number of documents per token, and the corpus figures."""
    lengths = docs.select("doc_id", tokens(text_col).alias("found"), F.size(tokens(text_col)).alias("length"))
    each = lengths.select("doc_id", "length", F.explode("found").alias("term"))
    counts = each.groupBy("term", "doc_id", "length").agg(F.count(F.lit(1)).alias("times"))
    postings = materialize(counts.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id"), store, POSTINGS)
    terms = postings.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    materialize(terms.repartitionByRange("term").sortWithinPartitions("term"), store, TERMS)
    materialize(lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean_length")), store, CORPUS)


def _corpus(spark: SparkSession, store: str) -> tuple[Column, Column]:
    """The number of documents and their mean length."""
    corpus = read_table(spark, store, CORPUS)
    return corpus.select("n").scalar(), corpus.select("mean_length").scalar()


def _weighted(spark: SparkSession, store: str, asked: DataFrame) -> DataFrame:
    """The postings of the tokens in ``asked`` with ``part``, what each adds to a document's score."""
    n, mean = _corpus(spark, store)
    idf = F.log(1 + (n - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    # Weights first: the few tokens of queries against one row a token.
    wanted = asked.join(read_table(spark, store, TERMS), "term").withColumn("idf", idf)
    times = F.col("times")
    part: Column = F.col("idf") * times * (K1 + 1) / (times + K1 * (F.lit(1 - B) + B * F.col("length") / mean))
    return wanted.join(read_table(spark, store, POSTINGS), "term").withColumn("part", part)


def search_index(spark: SparkSession, store: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents for a query: ``search_rank, doc_id, score``."""
    terms = query_terms(query)
    if not terms:
        raise ValueError("the query has no terms")
    queries = spark.createDataFrame([(query, t) for t in terms], "query string, term string")
    scores = _weighted(spark, store, queries).groupBy("doc_id").agg(F.round(F.sum("part"), 12).alias("score"))
    best = scores.orderBy(F.desc("score"), "doc_id").limit(k)
    # Numbering runs over the k rows kept.
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "doc_id"))
    return best.select(rank.alias("search_rank"), "doc_id", "score")


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score a block of documents for a block of searches, and keep the ``k`` best of each search."""

    def best(searches: pa.Table, postings: pa.Table) -> pa.Table:
        queries = searches["query"].to_pylist()
        documents, place = np.unique(postings["doc_id"].to_numpy(), return_inverse=True)
        coded = postings["term"].combine_chunks().dictionary_encode()
        code, part = coded.indices.to_numpy(), postings["part"].to_numpy()
        order = np.argsort(code, kind="stable")
        ends = np.cumsum(np.bincount(code, minlength=len(coded.dictionary)))
        held = {term: order[end - size : end] for term, end, size in zip(coded.dictionary.to_pylist(), ends, np.diff(ends, prepend=0))}
        found = []
        for first in range(0, len(queries) if len(documents) else 0, SEARCHES_AT_ONCE):
            asking: dict[str, list[int]] = {}
            for row, query in enumerate(queries[first : first + SEARCHES_AT_ONCE]):
                for term in query.split(" "):
                    asking.setdefault(term, []).append(row)
            scores = np.zeros((min(SEARCHES_AT_ONCE, len(queries) - first), len(documents)))
            # Always in the same order, so that equal documents get equal sums.
            for term in sorted(asking.keys() & held.keys()):
                scores[np.ix_(asking[term], place[held[term]])] += part[held[term]]
            scores = np.floor(scores * 1e12 + 0.5) / 1e12
            last = -np.partition(-scores, min(k, len(documents)) - 1, axis=1)[:, min(k, len(documents)) - 1]
            row, column = np.nonzero((scores > 0) & (scores >= last[:, None]))
            # Documents are in the order of their ids, which decides between equal scores.
            sort = np.lexsort((column, -scores[row, column], row))
            row, column = row[sort], column[sort]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((first + row[kept], documents[column[kept]], scores[row[kept], column[kept]]))
        row, document, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query": searches["query"].combine_chunks().take(pa.array(row)), "doc_id": pa.array(document, pa.int64()), "score": score})

    return best


def best_documents(spark: SparkSession, store: str, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents for each of many queries (tokens joined by a space): ``query, doc_id, score``.

    Common tokens make most documents answer most queries.  So every task scores a
    block of documents for a block of queries in memory, and hands on the best alone.
    """
    n = _corpus(spark, store)[0]
    document_blocks = F.greatest(F.lit(1), F.ceil(n / BLOCK_DOCUMENTS))
    search_blocks = F.greatest(F.lit(1), F.ceil(n / BLOCK_SEARCHES))

    def every(blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))

    asked = queries.select(F.explode(F.split("query", " ")).alias("term")).distinct()
    postings = _weighted(spark, store, asked).select("term", "doc_id", "part", F.pmod(F.xxhash64("doc_id"), document_blocks).alias("block"), every(search_blocks).alias("searches"))
    searches = queries.select("query", every(document_blocks).alias("block"), F.pmod(F.xxhash64("query"), search_blocks).alias("searches"))
    both = searches.groupBy("block", "searches").cogroup(postings.groupBy("block", "searches"))
    return both.applyInArrow(_best_of_block(k), "query string, doc_id long, score double")


def related_documents(docs: DataFrame, store: str, title_col: str = "title", k: int = RELATED) -> DataFrame:
    """For every document, the ``k`` others that answer a search for its title best.

    Titles with the same tokens are one search.  It keeps one document more than
    asked for, as each document leaves itself out.
    """
    terms = F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower(title_col), TOKEN_SEPARATOR), "")))
    titles = docs.select("doc_id", F.array_join(terms, " ").alias("query")).where("query != ''")
    order = [F.desc("score"), F.asc("related_doc_id")]
    best = best_documents(docs.sparkSession, store, titles.select("query").distinct(), k + 1).withColumnRenamed("doc_id", "related_doc_id")
    others = titles.join(best, "query").where("doc_id != related_doc_id")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(*order))
    return others.select("doc_id", rank.alias("related_rank"), "related_doc_id", "score").where(F.col("related_rank") <= k)


def run_related_compliance_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the guidance notes, and search for the title of each."""
    docs, store = table_scan(spark, tables_dir, "compliance_docs"), new_work_dir(spark, "search")
    build_index(docs, store)
    return related_documents(docs, store)


# The same result in DuckDB's SQL, without an index.
RELATED_COMPLIANCE_NOTES_SQL = f"""
WITH found AS (SELECT doc_id, unnest(list_filter(regexp_split_to_array(lower(body), '{TOKEN_SEPARATOR}'), lambda x: x <> '')) AS term FROM compliance_docs),
tf AS (SELECT doc_id, term, count(*) AS tf FROM found GROUP BY ALL),
dl AS (SELECT doc_id, sum(tf) AS dl FROM tf GROUP BY 1),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
corpus AS (SELECT count(*) AS n, (SELECT sum(dl) FROM dl) / count(*) AS avgdl FROM compliance_docs),
titles AS (SELECT DISTINCT doc_id, unnest(list_filter(regexp_split_to_array(lower(title), '{TOKEN_SEPARATOR}'), lambda x: x <> '')) AS term FROM compliance_docs),
scores AS (
  SELECT titles.doc_id, tf.doc_id AS related_doc_id,
    round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * {K1 + 1} / (tf + {K1} * ({1 - B} + {B} * dl / avgdl))), 12) AS score
  FROM titles JOIN tf USING (term) JOIN df USING (term) JOIN dl ON dl.doc_id = tf.doc_id, corpus
  WHERE titles.doc_id <> tf.doc_id GROUP BY ALL
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, related_doc_id) AS INTEGER) AS related_rank, related_doc_id, score
FROM scores QUALIFY related_rank <= {RELATED}
"""
