"""Text expressions: title cleaning, word splitting, substring tests, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words dropped from title word counts: the catalog questions' fixed list of
# 24 English stop words, in alphabetical order.  'an' and 'from' are not in it.
STOP_WORDS = (
    "a", "and", "as", "at", "but", "for", "he", "her", "i", "in", "it", "me",
    "my", "not", "of", "on", "or", "she", "that", "the", "this", "to", "with",
    "you",
)

# Everything that is neither a Unicode letter nor whitespace.  Java's
# whitespace class is used so that tabs survive (and stay inside a word).
NON_LETTER_PATTERN = r"[^\p{L}\p{javaWhitespace}]"

# Characters other than ASCII letters, digits and the space character.
NON_LABEL_PATTERN = r"[^A-Za-z0-9 ]"


def normalize_text(text: Column) -> Column:
    """Delete every non-letter, non-whitespace character, then lower-case.

    Punctuation and digits are deleted, not treated as separators, so
    ``Rock-n-Roll`` becomes ``rocknroll``.  Lower-casing follows Unicode's
    default rules, including the word-final sigma.
    """
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), NON_LETTER_PATTERN, ""))


def title_words(text: Column, stop_words=STOP_WORDS) -> Column:
    """Array of the countable words of a title.

    The normalized text is split on the space character only; empty pieces
    and stop words are dropped.  Every occurrence stays, repeats included.
    """
    stop = list(stop_words)
    pieces = F.split(normalize_text(text), " ", -1)
    if stop:
        return F.filter(pieces, lambda w: (w != "") & ~w.isin(stop))
    return F.filter(pieces, lambda w: w != "")


def title_word_rows(df, column: str = "title", stop_words=STOP_WORDS, alias: str = "word"):
    """One row per countable word occurrence of a text column.

    The cleaned text is exploded on the space character and the pieces are
    then filtered as rows, which keeps the whole step in generated code (the
    stop-word test becomes a hash-set lookup).
    """
    pieces = df.select(F.explode(F.split(normalize_text(F.col(column)), " ", -1)).alias(alias))
    keep = F.col(alias) != ""
    if stop_words:
        keep = keep & ~F.col(alias).isin(list(stop_words))
    return pieces.where(keep)


def contains_text(text: Column, needle: str) -> Column:
    """Literal, case-sensitive substring test; NULL text never matches."""
    return F.coalesce(F.contains(text, F.lit(needle)), F.lit(False))


def sanitize_label(value: Column) -> Column:
    """Keep ASCII letters, digits and spaces only; nothing is trimmed."""
    return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), NON_LABEL_PATTERN, "")
