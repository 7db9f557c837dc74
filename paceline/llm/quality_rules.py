"""Line-first cleaning: judge every line, drop the failures, then judge what is left.

Everything is a Spark SQL expression on one row, so a document never leaves the
JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

# A line of prose ends a sentence, perhaps inside a closing quote or bracket; a long
# one that was cut off at least holds one.
SENTENCE_END = r"[.!?…:;。！？][\"'”’»)\]]*\s*$"
INNER_END = r"[.!?…。！？][\"'”’»)\]]*\s"
LONG_LINE = 20
# Menu separators, three or more on one line.
MENU = r"(?:[|»›·•>].*?){3}"
# Phrases that sites repeat on every page.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)"
    r"|enable javascript|sign in|log in|subscribe to our|click here|lorem ipsum)\b"
)

# Bits that hold a word position; the rest of the long holds the window's hash.
POSITION_BITS = 28
POSITION_MASK = (1 << POSITION_BITS) - 1


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, between runs of ASCII white space."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a 3-word window that the text holds more than once.

    Windows are sorted by hash with their position in the low bits, so equal
    windows are neighbours; their words are compared before they count.
    """

    def covered(w: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        packed = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.shiftleft(window(i), POSITION_BITS).bitwiseOR(i.cast("long")),
        )
        return bind(F.sort_array(packed), lambda s: covered_by(w, s))

    def covered_by(w: Column, s: Column) -> Column:
        def equal(a: Column, b: Column) -> Column:
            i = a.bitwiseAND(F.lit(POSITION_MASK)).cast("int")
            j = b.bitwiseAND(F.lit(POSITION_MASK)).cast("int")
            same = F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)
            for k in range(3):
                same = same & (F.get(w, i + k) == F.get(w, j + k))
            return same

        repeated = F.filter(s, lambda x, k: equal(x, F.get(s, k - 1)) | equal(x, F.get(s, k + 1)))
        start = lambda x: x.bitwiseAND(F.lit(POSITION_MASK)).cast("int")
        spans = F.transform(repeated, lambda x: F.array(start(x), start(x) + 1, start(x) + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    return bind(words, lambda w: F.when(F.size(w) >= 3, covered(w)).otherwise(0))


def line_passes(line: Column, max_symbols_per_word: float = 0.1, max_upper: float = 0.5) -> Column:
    """The rules a single line must pass: punctuation, navigation, boilerplate."""
    letters = F.regexp_count(line, F.lit(r"\p{L}"))
    upper = F.regexp_count(line, F.lit(r"\p{Lu}"))
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    return (
        (line.rlike(SENTENCE_END) | ((n_words >= LONG_LINE) & line.rlike(INNER_END)))
        & (symbols <= n_words * max_symbols_per_word)
        & ((n_words < 3) | (upper <= letters * max_upper))
        & ~line.rlike(MENU)
        & ~(line.rlike(BOILERPLATE) & (n_words < 30))
    )


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_kept_text: float = 0.5,
) -> DataFrame:
    """Add counts, the cleaned text and the verdict to every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept_text_share``, ``clean_text`` and
    ``kept``. A document fails the base rules with fewer than ``min_words``
    words or when more than ``max_repeat_percent`` of them lie in repeated
    3-word windows. Of the rest, those are kept whose passing lines hold at
    least ``min_kept_text`` of the text.

    A null or blank text has no words: all counts are 0, ``clean_text`` is
    empty and the document is not kept. Repeated rows are judged alike, an
    empty table gives an empty result, and columns of the same names are
    replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    facts = bind(
        lines,
        lambda ls: F.struct(
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            F.length(F.array_join(ls, "\n")).alias("line_chars"),
            F.array_join(F.filter(ls, lambda line: line_passes(line)), "\n").alias("clean_text"),
        ),
    )
    word_facts = bind(
        words_of(body),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    share = F.length("clean_text") / F.greatest(F.col("_lines.line_chars"), F.lit(1))
    return (
        docs.withColumns({"_words": word_facts, "_lines": facts})
        .withColumns(
            {
                "n_words": F.col("_words.n_words"),
                "n_repeat_words": F.col("_words.n_repeat_words"),
                "n_dup_lines": F.col("_lines.n_dup_lines"),
                "clean_text": F.col("_lines.clean_text"),
                "word_chars": F.length(F.regexp_replace(body, SPACE + "+", "")).cast("long"),
                "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
            }
        )
        .withColumns({"base_failed": base_failed, "kept_text_share": share})
        .withColumn("kept", ~F.col("base_failed") & (F.col("kept_text_share") >= min_kept_text))
        .drop("_words", "_lines")
    )
