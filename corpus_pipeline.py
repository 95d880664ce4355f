"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the documents that its predecessor kept, and the folder of
the tables. ``run`` writes each stage's result under the session's checkpoint folder and hands on what it reads back.
All stages read whole texts, however long, accept an empty table and leave other columns as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granula.llm.exact_dedup import drop_exact_copies
from granula.llm.language import UNKNOWN, identify_languages, train_language_model
from granula.llm.near_duplicates import Similarity, drop_near_duplicates
from granula.llm.packing import pack_documents
from granula.llm.quality import score_quality, train_quality_model
from granula.operators.state import materialize

#: Share that a document's main language must have.
MAIN_LANGUAGE = 0.5
#: Probability of being good from which a document stays.
GOOD_ENOUGH = 0.5


def _with_whole_row(docs: DataFrame) -> DataFrame:
    """``text`` and, safe from columns that a stage adds, the whole row as ``row``."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a main language, those without a letter (null, empty) included. Repeated rows stay or go together."""
    judged = identify_languages(_with_whole_row(docs), train_language_model(docs))
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE)).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like those labelled as bad.

    A document with several labels counts as bad if one of them says so. A null text is judged as an empty one.
    Repeated rows stay or go together.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    model = train_quality_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(_with_whole_row(docs), model, out="good").where(F.col("good") >= GOOD_ENOUGH).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text; null and empty texts are copies of each other."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles; texts without words all stay."""
    return drop_near_duplicates(docs, width=5, similar=Similarity(80, 100))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; a null text has only its end token."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("exact de-duplication", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
