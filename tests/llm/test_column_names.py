"""Tables whose columns have the names that the operators use for themselves."""

from __future__ import annotations

from granula.llm.exact_dedup import drop_exact_copies
from granula.llm.language import identify_languages, train_language_model
from granula.llm.near_duplicates import drop_near_duplicates


def test_clashing_columns_stay_as_they_are(spark):
    names = ["_digest", "_kept_id", "_Kept_Digest", "_judged"]
    rows = [(1, "one two three", "en", *names), (2, "one  two three", "en", *names), (3, None, None, *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    for result in (drop_exact_copies(docs), drop_near_duplicates(docs)):
        assert result.columns == docs.columns
        assert sorted(map(tuple, result.collect())) == [rows[0], rows[2]]
    judged = identify_languages(docs, train_language_model(docs))
    assert judged.count() == 3 and judged.select(*names).distinct().collect() == [tuple(names)]
