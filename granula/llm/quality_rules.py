"""Quality rules for texts as a short-circuit cascade.

Each rule is a condition that rejects a text. Their cost and the share of texts that they reject are
measured on a sample; the rule that rejects most for its cost comes first, and a text that
one rule rejects is not shown to the later ones. The order changes the work, never the verdict.
Everything runs as Spark expressions, inside the scan of the texts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granula.llm.folds import sampled
from granula.operators.state import materialize

#: About so many rows are sampled, and each rule sees them so often while it is timed.
SAMPLE_ROWS = 1000
TIMED_PASSES = 10
#: Words in a window that counts as repeated when the text has it twice.
WINDOW = 5

_SPACE = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Rule:
    """A SQL condition on ``text`` and the columns of :func:`measure_texts` that rejects a text; null does not."""

    name: str
    rejects: str


RULES = (
    Rule("few words", "n_words < 10"),
    Rule("repeated passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("word length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("words without letters", r"5 * regexp_count(text, '(?<![^ \\t-\\r])[^ \\t-\\r\\p{L}]+(?![^ \\t-\\r])') > 2 * n_words"),
    Rule("cut lines", r"10 * regexp_count(text, '(?m)(\\.\\.\\.|…)[ \\t\\r]*$') > 3 * regexp_count(text, '(?m)^.*[^ \\t-\\r]')"),
    Rule("lists", r"10 * regexp_count(text, '(?m)^[ \\t]*[-*•‣][ \\t]') > 9 * regexp_count(text, '(?m)^.*[^ \\t-\\r]')"),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _covered(positions: Column, width: int) -> Column:
    """Number of places in the windows of ``width`` that start at the ascending ``positions``."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(positions, start, lambda a, p: F.struct(
        (p + width).alias("end"), (a["total"] + F.least(F.lit(width), p + width - a["end"])).alias("total")), lambda a: a["total"])


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Number of words inside windows of ``width`` words that occur twice or more, the first time included.

    Windows are told apart by 64-bit hashes.
    """
    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= width, F.sequence(F.lit(0), F.size(w) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    def positions(ordered: Column) -> Column:
        same = lambda s, k: F.coalesce(F.get(ordered, k)["hash"] == s["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda s, k: same(s, k - 1) | same(s, k + 1)), lambda s: s["at"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_covered(_let(placed, positions), width))

    return _let(_let(words, windows), count)


def measure_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` and what the rules look at; a null text counts as empty.

    ``n_words`` runs of anything but space and the control characters 9 to 13, ``word_chars`` code
    points in them, ``n_symbols`` characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal
    an earlier line, ``n_repeat_words`` words in five-word windows that occur again in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    words = F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(_SPACE)) != "")
    long = lambda c, name: c.cast("long").alias(name)
    return texts.select("*", words.alias("_words")).select(
        "doc_id", "text", long(F.size("_words"), "n_words"),
        long(F.length(F.regexp_replace("text", "[ \\t-\\r]+", "")), "word_chars"),
        long(F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")), "n_symbols"),
        long(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), "n_dup_lines"),
        long(repeated_words(F.col("_words")), "n_repeat_words"))


def order_rules(measured: DataFrame, rules: Sequence[Rule], *, most_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling share of rejected texts for the seconds they take, both measured on about
    ``most_rows`` rows. Rules that reject nothing there come last, the quickest first."""
    sample = materialize(measured.where(sampled("doc_id", measured.select("doc_id").count(), most_rows)), "rule-sample")
    row = sample.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.expr(r.rejects)).alias(f"r{i}") for i, r in enumerate(rules)]).first()
    often = sample.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.lit(TIMED_PASSES))))

    def seconds(condition: str) -> float:
        start = time.perf_counter()
        often.where(F.expr(condition)).select("_pass").write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    seconds("n_words < 0")  # so that the first rule isn't charged for warming up
    idle = min(seconds("n_words < 0") for _ in range(2))
    costs = [max(seconds(r.rejects) - idle, 0.001) for r in rules]
    shares = [row[f"r{i}"] / max(row["rows"], 1) for i in range(len(rules))]
    order = sorted(range(len(rules)), key=lambda i: (-shares[i] / costs[i], costs[i]))
    return [rules[i] for i in order]


def judge_texts(docs: DataFrame, rules: Sequence[Rule] = RULES, *, id_col: str = "doc_id", text_col: str = "text",
                most_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The columns of :func:`measure_texts` for each row, and ``rejected_by``: null if every rule lets the text pass.

    Otherwise it names the first rule of the cascade that rejects the text; which one that is may differ
    between runs where several do. Null and empty texts have no words. Repeated rows are judged alike. Other
    columns are ignored.
    """
    measured = measure_texts(docs, id_col=id_col, text_col=text_col)
    cascade = [F.when(F.expr(r.rejects), F.lit(r.name)) for r in order_rules(measured, rules, most_rows=most_rows)]
    return measured.withColumn("rejected_by", F.coalesce(*cascade, F.lit(None).cast("string")))
