"""Line-first cleaning: judge every line, drop the failing ones, then judge the document.

A line fails when it is a menu, a row of symbols, shouting, a piece of page
boilerplate, or a short fragment without closing punctuation.  A document that
loses too much of its text with these lines is rejected.  Everything is a Spark
expression over one row, so nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
#: Largest share of a document's words that may lie in repeated three-word windows.
MAX_REPEATED = 0.5
#: Largest share of a document's characters that failing lines may take with them.
MAX_LOST = 0.3

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
#: Characters that set the entries of a menu apart, and those of decoration and markup.
SEPARATORS, SYMBOLS = "|»›•·", "#*$%&<>"
CLOSING_MARK = r"""[.!?:;…。！？]["'”’»)\]]*[\x20\x09-\x0D]*$"""
#: Wording of page furniture; it counts in short lines only.
BOILERPLATE = (r"(?i)\b(?:accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
               r"|sign (?:in|up)|log ?in|subscribe to our|click here|read more|share this|skip to (?:main )?content"
               r"|back to top|powered by|lorem ipsum)\b")
#: Words up to which a line counts as short, for fragments and for boilerplate.
FRAGMENT_WORDS, SHORT_WORDS = 8, 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANK_RUN), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice.

    Windows are compared by a 64-bit hash: sorted by it, equal windows are
    neighbours.  Overlapping windows count each of their words once.
    """
    hashes = F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda i: F.xxhash64(
        F.get(words, i - 2), F.get(words, i - 1), F.get(words, i)))

    def covered(own: Column) -> Column:
        windows = F.transform(own, lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("at")))
        repeated = let(F.sort_array(windows), lambda s: F.filter(s, lambda w, i: (
            F.get(s, i - 1)["hash"].eqNullSafe(w["hash"]) | F.get(s, i + 1)["hash"].eqNullSafe(w["hash"]))))
        return let(F.sort_array(F.transform(repeated, lambda w: w["at"])), lambda at: F.aggregate(
            F.transform(at, lambda here, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - here, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(words) > 3, let(hashes, lambda own: F.when(
        F.size(F.array_distinct(own)) < F.size(own), covered(own)).otherwise(0))).otherwise(0)


def line_passes(line: Column) -> Column:
    """Whether a line with at least one word is worth keeping."""
    count = lambda marks, of: F.length(F.regexp_replace(marks, f"[^{of}]+", ""))
    marks = F.regexp_replace(line, f"[^!{SEPARATORS}{SYMBOLS}]+", "")
    return let(F.size(F.split(line, BLANK_RUN)), lambda n: let(marks, lambda m: ~(
        (4 * count(m, SEPARATORS) > n)
        | (5 * count(m, SYMBOLS) > n)
        | (3 * count(m, "!") > n) & (n > 3)
        | (n <= SHORT_WORDS) & line.rlike(BOILERPLATE)
        | (n <= FRAGMENT_WORDS) & ~line.rlike(CLOSING_MARK))))


def judged(text: Column) -> Column:
    """A struct of the measures of ``text``, its ``cleaned`` form and whether it is ``kept``.

    A null text counts as empty, and an empty text is not kept.
    """
    text = F.coalesce(text, F.lit(""))

    def verdict(words: Column, lines: Column) -> Column:
        count, repeats = F.size(words), repeated_words(words)
        cleaned = F.array_join(F.array_distinct(F.filter(lines, line_passes)), "\n")
        measures = F.struct(
            count.cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(f"[|{SYMBOLS}]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeats.cast("long").alias("n_repeat_words"),
            F.length(F.array_join(lines, "\n")).alias("line_chars"), cleaned.alias("cleaned"))
        return let(measures, lambda m: let(
            (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED * m["n_words"]), lambda failed: F.struct(
                *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                failed.alias("base_failed"),
                (~failed & (F.length(m["cleaned"]) >= (1 - MAX_LOST) * m["line_chars"])).alias("kept"),
                m["cleaned"].alias("cleaned"))))

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    return let(words_of(text), lambda words: let(lines, lambda own: verdict(words, own)))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: its measures and whether it is kept.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept`` and ``cleaned``
    (the lines left, each once).
    """
    return docs.select("doc_id", judged(F.col("text")).alias("found")).select("doc_id", "found.*")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing and repeated lines; all other columns stay."""
    kept = F.explode(F.filter(F.array(judged(F.col("text"))), lambda v: v["kept"]))
    return docs.select(F.struct(*docs.columns).alias("doc"), kept.alias("found")).select(
        F.col("doc").withField("text", F.col("found.cleaned")).alias("doc")).select("doc.*")
