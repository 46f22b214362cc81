"""Hybrid retrieval: rank documents for each question by keyword score and vector similarity.

Common words make nearly every document a candidate for every question, so joining on terms would be close to a cross
join. Instead, each document is one row of weighted terms, and each task scores its own documents and returns only its
top k per question.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import present
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.picking import top_n_per_group
from tallyhouse.operators.sharded_search import search_all_shards
from tallyhouse.operators.sizing import spread
from tallyhouse.plans.retrieval.kernels import top_k_documents, best_keyword_scores
from tallyhouse.plans.retrieval.vectors import DIMENSIONS, read_embeddings
from tallyhouse.sources.raw import read_table
from tallyhouse.sources.scratch import materialize

# Scores equal to this many decimal places are tied, so that floating-point noise doesn't affect the ranking.
SCORE_DECIMALS = 9

# Sentinel that never occurs in text. Added to every document, so the term-counting pass also counts documents.
_MATCH_ALL_TERM = ""


def terms(text_col: str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_search_rows(term_weights: DataFrame, vectors: DataFrame) -> DataFrame:
    """Left join ``embedding`` onto rows of ``id``, ``terms`` and ``weights``, and materialize the result."""
    return materialize(
        term_weights.toDF("id", "terms", "weights").join(vectors, "id", "left")
    )


def _join_embeddings(documents: DataFrame, vectors: DataFrame) -> DataFrame:
    """Left join ``embedding`` onto each document's ``id`` and ``text``. ``vector_no`` numbers the embeddings per id.

    The join precedes tokenisation, since terms and weights are larger than the raw text. A document with a null id
    can't be retrieved, so its text is set to null and it contributes only to the document count.
    """
    texts = documents.select(
        F.col("doc_id").alias("id"),
        F.when(present("doc_id"), F.col("text")).alias("text"),
    )
    numbered = vectors.withColumn(
        "vector_no", F.row_number().over(Window.partitionBy("id").orderBy("id"))
    )
    return spread(texts, "id").join(numbered, "id", "left").fillna({"vector_no": 1})


def _term_frequencies(documents: DataFrame) -> DataFrame:
    """Replace each text with its distinct terms and log-scaled frequencies, by counting runs of sorted tokens."""
    words, starts = F.col("words"), F.col("starts")
    run_starts = F.transform(
        words,
        lambda word, index: F.when(~word.eqNullSafe(F.get(words, index - 1)), index),
    )

    def log_tf(start: Column, run_index: Column) -> Column:
        return 1 + F.log(
            F.coalesce(F.get(starts, run_index + 1), F.size(words)) - start
        )

    return (
        documents.withColumn("words", F.sort_array(terms("text")))
        .withColumn("starts", F.array_compact(run_starts))
        .withColumns(
            {
                "terms": F.transform(starts, lambda start: words[start]),
                "weights": F.transform(starts, log_tf),
            }
        )
        .drop("text", "words", "starts")
    )


def _inverse_document_frequencies(
    questions: DataFrame, indexed: DataFrame
) -> DataFrame:
    """Return each question's distinct terms that occur in the corpus, with their inverse document frequencies."""
    query_terms = F.array_append(F.array_distinct(terms("text")), _MATCH_ALL_TERM)
    doc_terms = F.array_append(
        F.coalesce("terms", F.array()), F.when(F.col("vector_no") == 1, _MATCH_ALL_TERM)
    )
    queries = questions.select("item_id", F.explode(query_terms).alias("term"))
    matches = lookup_join(
        indexed.select(F.explode(doc_terms).alias("term")),
        queries.select("term").distinct(),
        ["term"],
    )
    doc_freqs = matches.groupBy("term").agg(F.count("*").alias("holders"))
    is_total = F.col("term") == _MATCH_ALL_TERM
    postings = F.collect_list(F.when(~is_total, F.struct("term", "holders"))).alias(
        "postings"
    )
    total_docs = F.max(F.when(is_total, F.col("holders"))).alias("total")
    query_stats = (
        lookup_join(queries, doc_freqs, ["term"])
        .groupBy("item_id")
        .agg(postings, total_docs)
    )
    idf = F.transform(
        "postings.holders", lambda doc_freq: F.log(1 + F.col("total") / doc_freq)
    )
    return query_stats.filter(F.size("postings") > 0).select(
        "item_id", "postings.term", idf
    )


def retrieve(
    questions: DataFrame, documents: DataFrame, embeddings: DataFrame, k: int = 5
) -> DataFrame:
    """Return each question's top ``k`` documents among those that share a term with it. The ranking is exact.

    The score is the mean of the TF-IDF score, normalised by the question's maximum, and the cosine similarity of the
    two valid embeddings (0 if either is missing). One pass over the documents finds that maximum, and a second ranks.
    """
    vectors = embeddings.select(F.col("vec_id").alias("id"), "embedding")
    indexed = materialize(_term_frequencies(_join_embeddings(documents, vectors)))
    queries = _build_search_rows(
        _inverse_document_frequencies(questions, indexed), vectors
    )
    searchable = indexed.filter(present("terms")).drop("vector_no")
    keyword_inputs = searchable.drop("embedding"), queries.drop("embedding")
    best_per_task = search_all_shards(
        *keyword_inputs, best_keyword_scores, "id bigint, best double"
    )
    candidates = search_all_shards(
        searchable,
        materialize(
            queries.join(
                best_per_task.groupBy("id").agg(F.max("best").alias("best")), "id"
            )
        ),
        lambda doc_batch, query_batch: top_k_documents(
            doc_batch, query_batch, k, SCORE_DECIMALS, DIMENSIONS
        ),
        "item_id bigint, doc_id bigint, keyword_score double, vector_score double",
    ).withColumn("score", (F.col("keyword_score") + F.col("vector_score")) / 2)
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "doc_id"]
    ranked = top_n_per_group(candidates, ["item_id"], order_by, k, "result_rank")
    return ranked.select(
        "item_id", "result_rank", "doc_id", "keyword_score", "vector_score", "score"
    )


def hybrid_retrieval(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Retrieve documents for each benchmark question by keyword score, reranked with vector similarity."""
    questions = read_table(spark, data_dir, "benchmark")
    documents = read_table(spark, data_dir, "documents")
    return retrieve(questions, documents, read_embeddings(spark, data_dir), count)
