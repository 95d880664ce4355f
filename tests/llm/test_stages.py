"""Each stage of the corpus pipeline on small made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from granula.llm.byte_bpe import decode_ids, encode_texts

GOOD = "the river runs past old stone houses where people talk about bread and weather".split()
BAD = "click buy cheap free offer win now deal cash bonus casino pills".split()
FRENCH = "le chat dort dans une maison près du fleuve et nous mangeons du pain avec des amis".split()
EXTRA = {"score": -5.0, "row": "r", "lang_pred": "x", "good": "g", "a.b": 3}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 0-59 are good English, 60-119 French, 120-179 bad English; then odd rows and copies."""
    rnd = random.Random(4)
    text = lambda words: " ".join(rnd.choices(words, k=60))
    texts = [(text(words), lang) for words, lang in ((GOOD, "en"), (FRENCH, "fr"), (BAD, "en")) for _ in range(60)]
    long = " ".join(rnd.choices(GOOD, k=40_000))
    near = texts[0][0].split()
    texts += [(None, "en"), ("", None), ("12 34 !", "en"), (long, None), (texts[1][0].replace(" ", "\n"), "en"), (" ".join(near[:-1]), "en")]
    rows = [(i, t, lang, *EXTRA.values()) for i, (t, lang) in enumerate(texts)]
    rows.append(rows[2])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, row string, lang_pred string, good string, `a.b` int")
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i < 120)) for i in range(180)] + [(5, 1), (None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return docs, folder


@pytest.mark.parametrize(("stage", "gone"), [
    (pipeline.keep_known_languages, {180, 181, 182}),
    (pipeline.keep_good_quality, set(range(120, 180))),
    (pipeline.drop_copies, {181, 184}),
    (pipeline.drop_near_copies, {184, 185}),
])
def test_filtering_stages(spark, corpus, stage, gone):
    docs, folder = corpus
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    ids = {r["doc_id"] for r in rows}
    odd = {180, 181, 182} if stage is pipeline.keep_good_quality else set()
    assert ids - odd == set(range(186)) - gone - odd
    before = {r["doc_id"]: r for r in docs.collect()}
    assert all(r == before[r["doc_id"]] for r in rows)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_packing_stage(spark, corpus):
    docs, folder = corpus
    pieces = pipeline.pack(spark, docs, folder).toPandas()
    assert set(pieces["doc_id"]) == set(range(186))
    assert (pieces.groupby("sequence_id")["length"].sum() <= 1024).all()
    assert pieces.loc[pieces["doc_id"].isin([180, 181]), "length"].tolist() == [1, 1]


def test_encoding_keeps_columns_with_dots(spark, corpus):
    docs, _ = corpus
    got = decode_ids(encode_texts(docs))
    assert got.columns == [*docs.columns, "ids", "decoded"]
    assert got.where("cast(decoded as string) = coalesce(text, '') and `a.b` = 3").count() == docs.count()
