"""The text operators applied to the tables in a folder, with the settings for regular runs.

Each function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granula.llm import language_model
from granula.llm.byte_bpe import decode_ids, encode_texts
from granula.llm.exact_dedup import exact_copies
from granula.llm.folds import fold
from granula.llm.language import identify_languages, train_language_model
from granula.llm.near_duplicates import Similarity, near_duplicates
from granula.llm.packing import pack_documents
from granula.llm.quality import score_quality, train_quality_model
from granula.llm.quality_rules import judge_texts
from granula.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from granula.llm.whitening import fit_whitening, rounded, usable_vectors, whiten

URL_RULES = (Rule(ALLOW, "com"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
             Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/"))

#: Score from which a document counts as good.
GOOD = 0.7


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, white space aside, and which row stays."""
    return exact_copies(_documents(spark, sf_dir))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents connected by sharing 85% of their four-word shingles."""
    return near_duplicates(_documents(spark, sf_dir), width=4, similar=Similarity(85, 100)).select(
        "doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of each document and its share; a third of the rows is held out of the training."""
    docs = _documents(spark, sf_dir).withColumn("held_out", fold("doc_id", 3) == 1)
    model = train_language_model(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages")


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of each document under a model that six sevenths of the rows train."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    scores = language_model.score_texts(docs, language_model.train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page's url, and which rule decides."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024 tokens."""
    return pack_documents(_documents(spark, sf_dir)).drop("ids")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    docs = decode_ids(encode_texts(_documents(spark, sf_dir).select("doc_id", "text")))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good; a quarter of the labels is held out of the training."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = train_quality_model(docs.where("not held_out").join(labels, "doc_id"))
    return score_quality(docs, model).select("doc_id", "held_out", "score",
                                             (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it passes them all."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge_texts(_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"))


def embedding_components(spark: SparkSession, sf_dir: str, most: int = 4) -> DataFrame:
    """The leading whitened components of each embedding, and how far it lies from the mean.

    ``deviation`` is the squared distance times the square of the number of fitted vectors, a whole number; null beyond 64 bits.
    """
    vectors = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).select("vec_id", rounded("embedding").alias("x"))
    model = fit_whitening(vectors, most=most)
    rows, sums = F.lit(model.rows).cast("long"), F.array(*[F.lit(s).cast("long") for s in model.sums])
    gap = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(rows, x), s))
    deviation = F.aggregate(gap, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    placed = whiten(vectors, model).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), rows.alias("n"), "deviation", "whitened",
                         F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
