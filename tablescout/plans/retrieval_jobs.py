"""Jobs that search tables for questions: the catalog index, the stored vector collection,
exact and approximate k-NN, and the service's answer path built on them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.functions.hashing import HASHING_DIM, hashing_vector
from tablescout.functions.vectors import is_zero_vector
from tablescout.operators import (
    answer_audit,
    catalog,
    documents,
    ivf,
    responses,
    retrieval,
    reuse,
    vectors,
)
from tablescout.operators import join_paths as chains
from tablescout.operators.requests import model_messages as build_messages
from tablescout.operators.requests import parse_requests as parse_bodies
from tablescout.operators.requests import validate_questions as validate
from tablescout.operators.sentence_model import embed_with_model
from tablescout.operators.table_parts import nearest_by_part
from tablescout.operators.word_search import search_by_words as rank_by_words
from tablescout.plans import catalog_jobs
from tablescout.plans import settings as S
from tablescout.sources import collection as store
from tablescout.sources.tables import read_table
from tablescout.sources.vector_index import updated_index
from tablescout.workspace import shared_dir, written_once

TABLE_VECTORS = "table_vectors"


# ---------------------------------------------------------------- catalog index and questions

def catalog_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table documents with their hashing embedding, kept in memory for repeated use."""
    docs = documents.with_embedding(catalog_jobs.table_documents(spark, data_dir))
    return docs.persist(StorageLevel.MEMORY_AND_DISK)


def _searchable(docs: DataFrame) -> DataFrame:
    return docs.where(~is_zero_vector(F.col("embedding")))


def _question_vectors(validated: DataFrame) -> DataFrame:
    return (validated.where("valid")
            .select("request_id", hashing_vector(F.col("message")).alias("embedding")))


def question_hits(validated: DataFrame, corpus: DataFrame,
                  k: int = S.HITS_PER_QUESTION) -> DataFrame:
    """``request_id, rank, id, distance`` for valid questions against the catalog corpus.

    The questions' vectors are written first, as they are counted before they are scored.
    """
    return retrieval.nearest_neighbors(
        written_once(_question_vectors(validated), "question-vectors"), _searchable(corpus), k,
        query_key="request_id", corpus_key="id", dim=HASHING_DIM)


def tables_for_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog tables nearest to each valid question, with their column counts."""
    validated = validate(parse_bodies(read_table(spark, data_dir, "chat_requests")))
    corpus = catalog_corpus(spark, data_dir)
    hits = question_hits(validated, corpus)
    return retrieval.attach_documents(hits, corpus, hit_key="id", doc_key="id",
                                      fields=("column_count",)).select(
        "request_id", "rank", "id", "distance", "column_count")


def join_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key columns on which each question's retrieved tables can be joined."""
    return catalog.join_conditions(tables_for_questions(spark, data_dir),
                                   catalog_jobs.scoped_extract(spark, data_dir))


def join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest chain of joins between each question's tables that share no key column."""
    return chains.join_paths(tables_for_questions(spark, data_dir),
                             catalog_jobs.scoped_extract(spark, data_dir))


def search_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog tables that share the most telling words with each valid question."""
    validated = validate(parse_bodies(read_table(spark, data_dir, "chat_requests")))
    return rank_by_words(validated.where("valid"), catalog_jobs.table_documents(spark, data_dir),
                         S.HITS_PER_QUESTION, question_key="request_id", question_col="message",
                         document_key="id", document_col="document")


def search_table_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog tables with the part nearest to each valid question."""
    validated = validate(parse_bodies(read_table(spark, data_dir, "chat_requests")))
    parts = documents.document_parts(catalog_jobs.scoped_extract(spark, data_dir), S.PART_WORDS)
    return nearest_by_part(_question_vectors(validated), documents.with_embedding(parts, "text"),
                           S.HITS_PER_QUESTION, query_key="request_id", document_key="id",
                           dim=HASHING_DIM)


def retrieval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid questions that no catalog table matches well (or at all)."""
    validated = validate(parse_bodies(read_table(spark, data_dir, "chat_requests")))
    hits = question_hits(validated, catalog_corpus(spark, data_dir))
    return retrieval.retrieval_gaps(validated, hits, S.GAP_DISTANCE)


def owner_retrieval_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, how many questions its tables serve, and how often in first place."""
    validated = validate(parse_bodies(read_table(spark, data_dir, "chat_requests")))
    corpus = catalog_corpus(spark, data_dir)
    return retrieval.owner_retrieval_share(question_hits(validated, corpus), corpus)


def similar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each indexed table, the most similar other tables."""
    corpus = _searchable(catalog_corpus(spark, data_dir))
    return retrieval.nearest_neighbors(
        corpus, corpus, S.SIMILAR_TABLES, query_key="id", corpus_key="id",
        out_corpus="neighbor_id", dim=HASHING_DIM, exclude_self=True)


def _requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    parsed = parse_bodies(read_table(spark, data_dir, "chat_requests"))
    return parsed, validate(parsed)


def _contexts(spark: SparkSession, data_dir: str):
    parsed, validated = _requests(spark, data_dir)
    corpus = catalog_corpus(spark, data_dir)
    hits = question_hits(validated, corpus)
    ctx = responses.assemble_context(validated.where("valid"), hits, corpus)
    return parsed, validated, ctx


def _tables_used(spark: SparkSession, data_dir: str, validated: DataFrame) -> DataFrame:
    hits = question_hits(validated, catalog_corpus(spark, data_dir))
    return responses.tables_used(validated.where("valid"), hits)


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's retrieved documents joined into one context, with their ids."""
    return _contexts(spark, data_dir)[2]


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grounded system prompt of each valid request."""
    return responses.build_prompts(assemble_context(spark, data_dir), S.PROMPT_PREAMBLE,
                                   S.PROMPT_GROUNDING, S.PROMPT_FALLBACK)


def context_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and characters of each request's context."""
    return responses.context_sizes(assemble_context(spark, data_dir))


def source_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The citation line of each request."""
    _, validated = _requests(spark, data_dir)
    return responses.source_citations(_tables_used(spark, data_dir, validated))


def response_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response of every request, from its recorded final model attempt."""
    _, validated = _requests(spark, data_dir)
    replies = responses.final_replies(read_table(spark, data_dir, "model_replies"))
    return responses.response_envelopes(validated, replies,
                                        _tables_used(spark, data_dir, validated))


def reuse_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid request, the answer that an earlier request got to the same messages."""
    parsed, validated = _requests(spark, data_dir)
    replies = responses.final_replies(read_table(spark, data_dir, "model_replies"))
    answers = (responses.response_outcomes(validated, replies).where("status = 200")
               .select("request_id", "response")
               .join(replies.select("request_id", "replied_at"), "request_id"))
    return reuse.reuse_answers(build_messages(validated, parsed), parsed, answers)


def audit_answer_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each table named in the answers' SQL exists and was supplied to the model."""
    return answer_audit.audit_answer_sql(response_envelopes(spark, data_dir),
                                         read_table(spark, data_dir, "cat_columns"))


def daily_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day of first receipt and response status."""
    parsed, validated = _requests(spark, data_dir)
    replies = responses.final_replies(read_table(spark, data_dir, "model_replies"))
    return responses.daily_request_outcomes(responses.response_outcomes(validated, replies), parsed)


def session_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each browser session's accepted questions and successful answers, in order."""
    _, validated = _requests(spark, data_dir)
    replies = responses.final_replies(read_table(spark, data_dir, "model_replies"))
    return responses.session_transcripts(read_table(spark, data_dir, "chat_requests"), validated,
                                         responses.response_outcomes(validated, replies))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service end to end with the offline stand-in model: one response per request."""
    from tablescout.plans.service import answer_requests
    from tablescout.operators.generation import offline_factory
    corpus = catalog_corpus(spark, data_dir)
    return answer_requests(read_table(spark, data_dir, "chat_requests"), corpus,
                           offline_factory)


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline stand-in model's answer for every valid request."""
    from tablescout.operators.generation import generate_answers as generate, offline_factory
    parsed, validated, ctx = _contexts(spark, data_dir)
    prompts = responses.build_prompts(ctx, S.PROMPT_PREAMBLE, S.PROMPT_GROUNDING,
                                      S.PROMPT_FALLBACK)
    messages = build_messages(validated, parsed)
    return generate(prompts.join(messages, "request_id"), offline_factory, S.ANSWER_MAX_TOKENS)


# ---------------------------------------------------------------- stored vector collection

def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.latest_vectors(read_table(spark, data_dir, "table_vectors"))


def latest_table_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's most recently loaded vector."""
    return _current(spark, data_dir)


def invalid_table_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vectors that retrieval must skip, with the reason."""
    return vectors.invalid_vectors(_current(spark, data_dir), S.VECTOR_MODEL, S.VECTOR_DIM)


def stale_table_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vectors whose id names no table any more."""
    return vectors.stale_vectors(_current(spark, data_dir),
                                 read_table(spark, data_dir, "cat_tables"))


def usable_table_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searchable corpus: current, usable vectors."""
    return vectors.usable_vectors(_current(spark, data_dir), S.VECTOR_MODEL, S.VECTOR_DIM)


def refresh_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the usable current vectors as a new complete version, and return it."""
    rows = usable_table_vectors(spark, data_dir).select("doc_id", "model", "embedding")
    store.publish(rows, f"{shared_dir(spark)}/collections", TABLE_VECTORS, key="doc_id",
                  embedder=S.VECTOR_MODEL, dimension=S.VECTOR_DIM)
    published, _ = store.open_collection(spark, f"{shared_dir(spark)}/collections",
                                         TABLE_VECTORS, S.VECTOR_MODEL)
    return published


def collection_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the collection, then open its newest version and count its documents."""
    refresh_collection(spark, data_dir)
    return store.collection_size(spark, f"{shared_dir(spark)}/collections", TABLE_VECTORS)


def valid_question_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored question vectors that can be searched: the collection's model, full length,
    not NULL and not all zero."""
    qv = read_table(spark, data_dir, "question_vectors")
    return qv.where((F.col("model") == S.VECTOR_MODEL) & F.col("embedding").isNotNull()
                    & (F.size("embedding") == S.VECTOR_DIM) & ~is_zero_vector(F.col("embedding")))


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored vectors nearest to one question vector (the first valid question)."""
    first = (valid_question_vectors(spark, data_dir).orderBy("request_id").select("embedding")
             .limit(1).collect())
    corpus = usable_table_vectors(spark, data_dir)
    if not first:
        return retrieval.search_top_k(corpus.limit(0), [0.0] * S.VECTOR_DIM,
                                      S.HITS_PER_QUESTION, corpus_key="doc_id")
    return retrieval.search_top_k(corpus, list(first[0]["embedding"]), S.HITS_PER_QUESTION,
                                  corpus_key="doc_id", dim=S.VECTOR_DIM)


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest stored vectors for every valid question vector."""
    return retrieval.nearest_neighbors(
        valid_question_vectors(spark, data_dir), usable_table_vectors(spark, data_dir),
        S.HITS_PER_QUESTION, query_key="request_id", corpus_key="doc_id", dim=S.VECTOR_DIM)


def compare_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The questions whose nearest tables the newest load of vectors changes, or puts in other order."""
    loads = read_table(spark, data_dir, TABLE_VECTORS)
    questions = valid_question_vectors(spark, data_dir)

    def hits(rows: DataFrame) -> DataFrame:
        corpus = vectors.usable_vectors(vectors.latest_vectors(rows), S.VECTOR_MODEL, S.VECTOR_DIM)
        return retrieval.nearest_neighbors(questions, corpus, S.HITS_PER_QUESTION,
                                           query_key="request_id", corpus_key="doc_id",
                                           dim=S.VECTOR_DIM)

    return retrieval.changed_hits(hits(vectors.before_newest_load(loads)), hits(loads))


def vector_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable stored vectors parted into cells, fitted to all of them."""
    index = ivf.index_cells(usable_table_vectors(spark, data_dir), key="doc_id",
                            dim=S.VECTOR_DIM, n_cells=S.IVF_CELLS)
    return index.members.select(F.col("key").alias("doc_id"), "cell")


def maintain_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loads that the stored index lacks, then answer every valid question from it.

    Only the first load fits cells; later ones join them, and replaced vectors are marked.
    """
    index = updated_index(
        read_table(spark, data_dir, TABLE_VECTORS),
        f"{shared_dir(spark)}/collections/{TABLE_VECTORS}-index",
        lambda load: vectors.usable_vectors(load, S.VECTOR_MODEL, S.VECTOR_DIM),
        cells=S.IVF_CELLS, dim=S.VECTOR_DIM)
    return ivf.ann_join(
        valid_question_vectors(spark, data_dir), index, S.HITS_PER_QUESTION,
        query_key="request_id", corpus_key="doc_id", dim=S.VECTOR_DIM, probes=S.IVF_PROBES,
        min_candidates=S.IVF_MIN_CANDIDATES)


def ann_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate nearest stored vectors for every valid question, from the stored index."""
    return maintain_vector_index(spark, data_dir)


def ann_recall_at_8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall at 8 of the approximate join against the exact join."""
    return ivf.recall_at_k(ann_join(spark, data_dir), knn_join(spark, data_dir),
                           query_key="request_id", corpus_key="doc_id")


def retrieval_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stored table is retrieved, and how often first."""
    return retrieval.retrieval_popularity(knn_join(spark, data_dir))


def attach_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hits with the text and column count of their table documents."""
    return retrieval.attach_documents(knn_join(spark, data_dir),
                                      catalog_jobs.table_documents(spark, data_dir))


def embed_documents_model(spark: SparkSession, data_dir: str,
                          model: DataFrame | None = None) -> DataFrame:
    """Table documents and valid questions embedded with a sentence model: ``kind, key,
    embedding``. ``model`` has ``piece`` and ``vector``; by default it is the folder's table
    ``sentence_model``."""
    model = model if model is not None else read_table(spark, data_dir, "sentence_model")
    docs = catalog_jobs.table_documents(spark, data_dir).select(
        F.lit("document").alias("kind"), F.col("id").alias("key"), F.col("document").alias("text"))
    questions = (validate(parse_bodies(read_table(spark, data_dir, "chat_requests")))
                 .where("valid")
                 .select(F.lit("question").alias("kind"),
                         F.col("request_id").cast("string").alias("key"),
                         F.col("message").alias("text")))
    return embed_with_model(docs.unionByName(questions), "text", model).drop("text")
