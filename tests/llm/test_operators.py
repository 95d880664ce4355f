"""Text operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import base64
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from granula.llm import language_model
from granula.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts
from granula.llm.chat import format_conversations, read_turns, trained_text
from granula.llm.fingerprints import fingerprint, likeness, winnow
from granula.llm.folds import fold
from granula.llm.language import identify_languages, train_language_model
from granula.llm.packing import BestFit, pack_documents
from granula.llm.quality import score_quality, train_quality_model
from granula.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

#: Made-up texts with odd characters, a tokenizer's end mark and white space of all kinds.
ODD_TEXTS = [None, "", " ", "a", "it's  two\n\n spaces\t\x1c!!\x1c and 12345 Straße", "<|endoftext|> plain", "日本語テキスト 😀😀",
             " lead no break   wide", "x" * 5000, "\n", "don't  \r\n stop ", "end  "]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts in a table that also has a null id, a repeated row and a column with a clashing name."""
    rows = [*enumerate(ODD_TEXTS), (None, "no id"), (3, "a")]
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int").repartition(3)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_byte_bpe_round_trip(odd_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = decode_ids(encode_texts(odd_docs)).collect()
    assert len(got) == len(ODD_TEXTS) + 2
    for row in got:
        assert row["ids"] == plain.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


@pytest.mark.parametrize("size", [7, 1024])
def test_packing(odd_docs, size):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    rows = pack_documents(odd_docs, size=size).toPandas()
    want = Counter()
    for i, text in [*enumerate(ODD_TEXTS), (None, "no id"), (3, "a")]:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % size or size if len(ids) > size else len(ids)
        for piece, start in enumerate([0, *range(first, len(ids), size)]):
            own = ids[start:start + size] if start else ids[:first]
            want[i, piece, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())] += 1
    assert Counter((None if math.isnan(r.doc_id) else int(r.doc_id), r.piece, r.start, r.length, r.ids_crc32)
                   for r in rows.itertuples()) == want
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= size


def test_best_fit_is_tight_and_bounded():
    rnd = random.Random(1)
    bins, lengths, used = BestFit(100, 8), [rnd.randint(1, 60) for _ in range(5000)], Counter()
    for length in lengths:
        sequence, offset = bins.place(length)
        assert offset == used[sequence]
        used[sequence] += length
        assert sum(map(len, bins.open)) == bins.count <= 8
    assert max(used.values()) <= 100 and len(used) < 1.1 * sum(lengths) / 100


def test_winnowing_guarantee(words):
    rnd = random.Random(2)
    for _ in range(40):
        shared = " ".join(rnd.choices(words, k=20))[:43]
        a, b = (" ".join(rnd.choices(words, k=rnd.randint(0, 30))) + shared + "end" for _ in range(2))
        assert set(winnow(a)[0].tolist()) & set(winnow(b)[0].tolist())
    hashes, positions = winnow("ab" * 40, gram=2, window=4)
    assert (np.diff(positions.astype(int)) == 2).all() and len(set(hashes.tolist())) == 1


def test_short_texts_share_fingerprints(words):
    rnd = random.Random(3)
    for size in range(18, 100):
        text, other = (" ".join(rnd.choices(words, k=60))[:size] for _ in range(2))
        edited = text[:size - size // 3] + other[:size // 3]
        for long in ("", other * 9):
            shared = set(winnow(text)[0].tolist()) & set(winnow(edited + long)[0].tolist())
            assert shared or long and size - size // 3 < 43


def test_fingerprints_of_odd_texts(odd_docs):
    got = odd_docs.select("text", fingerprint("text").alias("f")).select(
        "text", "f", likeness("f", "f").alias("same"), likeness("f", F.lit("")).alias("none")).collect()
    assert all(r["same"] == 1 and r["none"] == (0 if r["text"] else 1) for r in got)


def test_language_of_held_out_documents(documents, odd_docs):
    model = train_language_model(documents.where(fold("doc_id", 3) != 1))
    got = identify_languages(documents.where(fold("doc_id", 3) == 1), model).select("lang", "lang_pred", "score").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.97 and got["score"].between(0, 1).all()
    for row in identify_languages(odd_docs, model).collect():
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in row["text"] or ""))
    mixed = documents.where("lang in ('en', 'es')").groupBy().agg(
        F.concat(F.max_by(F.left("text", F.lit(800)), F.expr("if(lang = 'en', n_chars, 0)")),
                 F.max_by(F.left("text", F.lit(800)), F.expr("if(lang = 'es', n_chars, 0)"))).alias("text"))
    assert set(identify_languages(mixed, model).first()["languages"]) == {"en", "es"}


def test_quality_of_held_out_documents(spark, data_root, documents, odd_docs):
    labelled = documents.join(spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet")), "doc_id")
    model = train_quality_model(labelled.where(fold("doc_id", 4) != 2))
    got = score_quality(labelled.where(fold("doc_id", 4) == 2), model).select("quality", "score").toPandas()
    assert ((got["score"] >= 0.5) == got["quality"]).mean() > 0.9
    assert score_quality(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()


@pytest.mark.parametrize("frequent", [5, 1000])
def test_language_model(spark, odd_docs, words, frequent):
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choices(words[:60], k=rnd.randint(0, 50)))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    training = docs.where("doc_id % 3 > 0")
    got = language_model.score_texts(docs, language_model.train(training, frequent_words=frequent)).collect()
    tokens = lambda t: [w.lower() for w in re.findall(r"[^ \t-\r]+", t or "")] + [""]
    counts = Counter(w for i, t in [*rows, *enumerate(ODD_TEXTS), (3, "a")] if i % 3 for w in map(ascii, tokens(t)))
    total = sum(counts.values())
    by_id = {(i, len(tokens(t))): tokens(t) for i, t in rows if i > 20}
    assert len(got) == docs.count() and {r["train_tokens"] for r in got} == {total}
    for r in got:
        if own := by_id.get((r["doc_id"], r["n_tokens"])):
            base = sum(math.log10((counts[ascii(w)] + 1) / (total + len(counts) + 1)) for w in own)
            assert r["base_score"] == pytest.approx(base) and r["n_known"] == sum(counts[ascii(w)] > 0 for w in own)


def test_pairs_of_all_words_count(spark):
    # Made-up words: far more of them than any short list of frequent ones, each always before the same other.
    training = spark.createDataFrame([(f"a{i} b{i}",) for i in range(6000)] * 2, "text string")
    texts = spark.createDataFrame([(i, f"a{i} b{i + j}") for i in range(5990) for j in (0, 1)], "doc_id long, text string")
    for frequent in (100_000, 5):
        got = language_model.score_texts(texts, language_model.train(training, frequent_words=frequent))
        assert got.groupBy("doc_id").agg((F.max("score") - F.min("score")).alias("gap")).where("gap < 1").count() < 300


@pytest.mark.parametrize("frequent", [20, 1000])
def test_pairs_outside_the_filter_count(spark, words, frequent):
    rnd = random.Random(6)
    texts = [rnd.choices(words[:40], weights=range(1, 41), k=rnd.randint(0, 40)) for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    model = language_model.train(docs.where("doc_id < 150"), frequent_words=frequent, filter_bits=0)
    ends = [[*t, ""] for t in texts]
    counts = Counter(w for t in ends[:150] for w in t)
    pairs = Counter(p for t in ends[:150] for p in zip([t[-1], *t], t))
    total, weights = sum(counts.values()), model.shared.weights
    frequent_words = sum(n >= min(model.shared.vocabulary.times) for n in counts.values())
    assert frequent_words == len(model.shared.vocabulary.times) <= frequent
    for row in language_model.score_texts(docs, model).collect():
        want = 0
        for a, b in zip([ends[row["doc_id"]][-1], *ends[row["doc_id"]]], ends[row["doc_id"]]):
            weight = weights[counts[a].bit_length() if counts[a] >= min(model.shared.vocabulary.times) else 0]
            want += math.log10(weight * pairs[a, b] / counts[a] + (1 - weight) * (counts[b] + 1) / (total + len(counts) + 1))
        assert row["score"] == pytest.approx(want)


@pytest.mark.parametrize("most_keys", [0, 3, 200_000])
def test_url_rules(spark, most_keys):
    hosts = ["a.com", "www.b.a.com", "com", "A.NET", "x.org", "acom", ""]
    urls = [None, "", "no scheme", *[f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/fr/", "/enx", "/en#x", "?/en/")]]
    rules = [Rule(ALLOW, "com"), Rule(BLOCK, "a.com", "/en"), Rule(ALLOW, "b.a.com", "/en/"), Rule(BLOCK, "net", "")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = judge_urls(pages, rules, most_keys=most_keys).collect()
    assert len(got) == len(urls)
    for row in got:
        host, path = re.match(r"(?:.*?://([^/?#]*)([^?#]*))?", urls[row["page_id"]] or "").groups(default="")
        fits = [(len(r.host + r.path), r.host + r.path, r.verdict) for r in rules
                if host and f".{host.lower()}".endswith(f".{r.host}") and path.startswith(r.path)]
        assert (row["host"], row["path"]) == (host.lower(), path)
        assert (row["rule"], row["verdict"]) == (max(fits)[1:] if fits else (None, ALLOW))


def test_long_block_list(spark):
    # Made-up hosts, more of them than one filter holds.
    rules = [Rule(BLOCK, f"h{i}.org") for i in range(250_000)]
    pages = spark.createDataFrame([(1, "http://a.h249999.org/x"), (2, "http://h250000.org/")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules).collect()} == {1: BLOCK, 2: ALLOW}


def test_chat_round_trip(spark):
    # Made-up turns: other templates' marks, this template's own, repeated and missing values.
    rows = [(1, 0, "user", "<|end|>\n<|role|>assistant<|text|>"), (1, 1, "assistant", "<||x <"), (1, 2, "assistant", "|end|>"),
            (1, 3, "user", None), (1, 4, None, "</s>[INST] $1 \\ [/INST]"), (2, None, "assistant", ""), (2, 1, "assistant", "é😀"),
            (2, 1, "assistant", "é😀"), (None, 0, "user", "hi")]
    done = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3))
    got = {r["conv_id"]: r for r in done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                                trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv]["turns"]] == own
        assert got[conv]["loss"] == "".join(t for r, t in own if r == "assistant")
    assert got[1]["formatted"].count("<|role|>") == 4


def test_empty_tables(spark, odd_docs):
    none = odd_docs.where("false")
    for result in (pack_documents(none), encode_texts(none), identify_languages(none, train_language_model(
            none.withColumn("lang", F.lit("en")))), score_quality(none, train_quality_model(none.withColumn("quality", F.lit(1)))),
            language_model.score_texts(none, language_model.train(none)),
            judge_urls(none.selectExpr("doc_id as page_id", "text as url"), [Rule(BLOCK, "com")])):
        assert result.count() == 0
