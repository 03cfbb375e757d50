"""Rule-based quality filter: a table of thresholds compiled into column expressions over each document.

Everything is a built-in function on one row, so a filter run is a scan and
needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from in is it of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht und von zu
    au avec dans de des du en est et la le les pour que qui un une
    con del el en es la las los para por que se un una y
""".split()


@dataclass(frozen=True)
class Rule:
    """Documents pass while ``metric`` lies within ``low`` and ``high``; None leaves a side open."""

    metric: str
    low: float | None = None
    high: float | None = None


#: Wide enough for ordinary prose, also when it is short or has a repeated heading.
RULES = (
    Rule("mean_word_length", 2.5, 12),
    Rule("symbol_ratio", high=0.04),
    Rule("stop_word_ratio", low=0.05),
    Rule("duplicate_line_ratio", high=0.5),
)


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; none for a text without any."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column, runs: Column) -> Column:
    """How many words lie in a run of three that occurs again in the text.

    ``runs`` holds the hash and the position of every run, sorted, so equal runs are neighbours.
    """
    again = F.filter(runs, lambda run, i: (run["hash"] == F.get(runs, i - 1)["hash"])
                     | (run["hash"] == F.get(runs, i + 1)["hash"]))
    covered = F.flatten(F.transform(again, lambda run: F.array(run["at"], run["at"] + 1, run["at"] + 2)))
    return F.size(F.array_distinct(covered))


def quality_metrics(docs: DataFrame) -> DataFrame:
    """The counts and ratios that rules refer to, for every row of ``docs``, which itself is the struct ``document``.

    A null text has no words.  Ratios of a text without words are 0.
    """
    counted = (
        docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", split_words(F.col("text")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""))
        .withColumn("runs", F.when(F.size("words") >= 3, F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"),
                               i.alias("at")))))
            .otherwise(F.array().cast("array<struct<hash: bigint, at: int>>")))
        .select(
            "document",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(_without(F.col("text"), SPACES)).cast("long").alias("word_chars"),
            (F.char_length("text") - F.char_length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words"), F.col("runs")).cast("long").alias("n_repeat_words"),
            F.size("lines").alias("n_lines"),
            F.size(F.filter("words", lambda w: F.rtrim(F.lower(w), F.lit(".,;:")).isin(STOP_WORDS))).alias("n_stop_words"),
        )
    )

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return counted.withColumns({
        "mean_word_length": share("word_chars", "n_words"),
        "symbol_ratio": share("n_symbols", "word_chars"),
        "stop_word_ratio": share("n_stop_words", "n_words"),
        "duplicate_line_ratio": share("n_dup_lines", "n_lines"),
    })


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition that holds if every rule does."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict &= F.col(rule.metric) >= rule.low
        if rule.high is not None:
            verdict &= F.col(rule.metric) <= rule.high
    return verdict


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50) -> DataFrame:
    """The struct ``document``, its metrics, ``base_failed`` and ``kept`` for every row of ``docs``.

    A document fails the base rule with fewer than ``min_words`` words, or if
    more than half of them lie in repeated runs of three.  It is kept if it
    passes the base rule and all ``rules``.  Repeated rows are judged each.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (quality_metrics(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & passes(rules)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document, with its metrics."""
    judged = judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return judged.select("document.doc_id", *judged.drop("document").columns)


def drop_low_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, unchanged."""
    # A filter would be pushed below the projections, which would work out each metric again for every use of it.
    kept = judge_quality(docs, rules).select(F.explode(F.when(F.col("kept"), F.array("document"))).alias("document"))
    return kept.select("document.*")
