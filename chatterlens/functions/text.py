"""Text expressions: word splitting, digit tests, lexicon tokens, truncation.

Every function returns a Column built from Spark's regex and higher-order
functions, so tokenizing stays inside whole-stage code generation and no
Python runs per row.
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a word split breaks on: the Unicode White_Space property plus the
# four information separators U+001C..U+001F, which Python's str.split() also
# treats as white space. Written as one regex class understood by both Java
# regex and RE2.
WHITESPACE_CLASS = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
NON_WHITESPACE_RUN = f"[^{WHITESPACE_CLASS}]+"

# Edge characters a lexicon token loses: anything that is neither a letter nor
# a number.
EDGE_PUNCTUATION = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _ranges(code_points: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for cp in code_points:
        if out and out[-1][1] == cp - 1:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


@lru_cache(maxsize=1)
def digit_class() -> str:
    """Regex class of the characters whose Unicode numeric type is Digit or
    Decimal (Python's ``str.isdigit``), derived from the Unicode database."""
    points = [cp for cp in range(sys.maxunicode + 1)
              if not 0xD800 <= cp <= 0xDFFF and chr(cp).isdigit()]
    parts = []
    for lo, hi in _ranges(points):
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


def all_digits_pattern() -> str:
    return f"^[{digit_class()}]+$"


def split_words(text: Column) -> Column:
    """Array of the maximal runs of non-white-space characters of ``text``.

    Leading and trailing white space give no empty words; null text gives null.
    """
    return F.filter(F.split(text, WHITESPACE_RUN), lambda w: w != F.lit(""))


def word_tokens(text: Column) -> Column:
    """Lower-cased words of a comment, as the word reports count them."""
    return split_words(F.lower(text))


def is_all_digits(word: Column) -> Column:
    return word.rlike(all_digits_pattern())


def keep_word(word: Column, min_length: int = 3) -> Column:
    """Length and digit rules of the word reports (stop words are a join)."""
    return (F.length(word) >= F.lit(min_length)) & ~is_all_digits(word)


def lexicon_tokens(text: Column) -> Column:
    """Lower-cased words with edge punctuation stripped ('IDIOT!' -> 'idiot')."""
    return F.transform(split_words(F.lower(text)),
                       lambda w: F.regexp_replace(w, EDGE_PUNCTUATION, ""))


def lexicon_hits(text: Column, lexicon: list[str]) -> Column:
    """Number of tokens equal to a lexicon word; repeats count each time."""
    words = F.array(*[F.lit(w) for w in sorted(set(lexicon))])
    return F.coalesce(
        F.size(F.filter(lexicon_tokens(text), lambda w: F.array_contains(words, w))),
        F.lit(0)).cast("int")


def token_count(text: Column) -> Column:
    return F.coalesce(F.size(split_words(text)), F.lit(0)).cast("int")


def truncate_tokens(text: Column, max_tokens: int) -> Column:
    """``text`` cut after its ``max_tokens``-th word, separators kept.

    A text with at most ``max_tokens`` words is returned unchanged, so the
    result is always a prefix of the input.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    ws, word = f"[{WHITESPACE_CLASS}]", NON_WHITESPACE_RUN
    prefix = f"^{ws}*+(?:{word}+{ws}++){{{max_tokens - 1}}}{word}+"
    return F.when(token_count(text) <= F.lit(max_tokens), text).otherwise(
        F.regexp_extract(text, prefix, 0))
