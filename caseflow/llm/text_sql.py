"""SQL expression builders for words and shingles."""

from __future__ import annotations

from caseflow.functions.sql import literal

# Words are delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> str:
    """Return SQL that counts the words in ``text``, giving 0 for null."""
    return f"bigint(coalesce(regexp_count({text}, {literal(WORD)}), 0))"


def lower_words(text: str, pattern: str = WORD) -> str:
    """Return SQL that extracts all matches of ``pattern`` from the lowercased text, giving an empty array for null."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), {literal(pattern)}, 0)"


def shingle_hashes(words: str, width: int) -> str:
    """Return SQL that hashes each ``width``-word shingle of the array ``words``. A shorter array yields one shingle."""
    next_words = "".join(
        f", get({words}, place + {offset})" for offset in range(1, width)
    )
    start_words = f"slice({words}, 1, greatest(size({words}) - {width - 1}, 1))"
    return f"transform({start_words}, (word, place) -> xxhash64(word{next_words}))"


def uniform(*exprs: str) -> str:
    """Return SQL for a pseudorandom number in [0, 1) based only on ``exprs``, so task retries are deterministic."""
    return f"(shiftrightunsigned(xxhash64({', '.join(exprs)}), 11) / {2**53}D)"
