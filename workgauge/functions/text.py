"""Column expressions for the rule-based phrase chunker.

Everything here is a native Spark expression, so chunking runs inside the JVM
with whole-stage code generation and no Python worker.  The chunker lower-cases
the text, cuts it at every character that is not a Unicode letter, decimal
digit or white space, and at the stop words; every maximal run of remaining
words is one phrase occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import STOP_WORDS

WHITE_SPACE = r"\p{IsWhite_Space}"
# Any run of characters that is neither letter, decimal digit nor white space.
CUT_CHARS = r"[^\p{L}\p{Nd}\p{IsWhite_Space}]+"
BREAK = "|"


def stop_word_pattern(stop_words=STOP_WORDS) -> str:
    """Regex matching a whole stop word bounded by white space, a cut or the text ends."""
    alternatives = "|".join(sorted(stop_words, key=len, reverse=True))
    return rf"(?<![^\p{{IsWhite_Space}}|])(?:{alternatives})(?![^\p{{IsWhite_Space}}|])"


def marked_text(text: Column, stop_words=STOP_WORDS) -> Column:
    """Lower-cased text with every cut character run and stop word replaced by a break."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    cut = F.regexp_replace(lowered, CUT_CHARS, BREAK)
    return F.regexp_replace(cut, stop_word_pattern(stop_words), BREAK)


def collapse_space(c: Column) -> Column:
    """Turn every white space run into a single space."""
    return F.regexp_replace(c, WHITE_SPACE + "+", " ")


def phrases(text: Column, mode: str = "digits", max_chars: int = 100,
            stop_words=STOP_WORDS) -> Column:
    """array<string>: the non-empty cleaned phrases of a text, in text order.

    ``digits`` (default) deletes every decimal digit; ``truncate`` keeps digits
    and cuts each phrase to ``max_chars`` characters.  Cleaning that does not
    depend on run boundaries is done once on the whole text; each run is then
    only trimmed.
    """
    marked = marked_text(text, stop_words)
    if mode == "digits":
        runs = F.split(collapse_space(F.regexp_replace(marked, r"\p{Nd}", "")), r"\|")
        cleaned = F.transform(runs, lambda r: F.trim(r))
    elif mode == "truncate":
        runs = F.split(collapse_space(marked), r"\|")
        cleaned = F.transform(runs, lambda r: F.trim(F.substring(F.trim(r), 1, max_chars)))
    else:
        raise ValueError(f"unknown phrase cleaning mode {mode!r}")
    return F.filter(cleaned, lambda p: p != F.lit(""))
