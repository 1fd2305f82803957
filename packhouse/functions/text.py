"""Case- and accent-insensitive text matching. Whitespace and punctuation remain significant."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Root Unicode collation at primary strength.
COLLATION = "UNICODE_CI_AI"

# No code point above this one decomposes into a letter and accents.
_MAX_ACCENTED_CODE_POINT = 0x1FFFF


def apply_collation(text: Column | str) -> Column:
    """Collate ``text`` so that comparison, grouping and sorting ignore case and accents."""
    return F.collate(text, COLLATION)


def fold_text(text: Column | str) -> Column:
    """Lowercase ``text`` and strip its accents, for matching that collations don't support."""
    lowercased = F.lower(text)
    accented, unaccented = _build_accent_mapping()
    stripped = F.regexp_replace(
        F.translate(lowercased, accented, unaccented), r"\p{Mn}", ""
    )
    return F.when(_is_ascii(text), lowercased).otherwise(stripped)


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Check whether ``text`` contains the literal ``keyword`` under the registry's collation."""
    _validate_keyword(keyword)
    collated_match = apply_collation(text).contains(keyword)
    if not keyword.isascii():
        return collated_match
    # A byte search is sufficient for ASCII and many times faster than a collated search.
    return F.when(_is_ascii(text), F.lower(text).contains(keyword.lower())).otherwise(
        collated_match
    )


def matches_keyword(folded_text: Column | str, keyword: str) -> Column:
    """Check whether ``keyword`` occurs in text already normalized with ``fold_text``.

    The keyword supports LIKE wildcards: ``_`` matches one character and ``%`` zero or more.
    """
    _validate_keyword(keyword)
    pattern = "%" + keyword.replace("\\", "\\\\") + "%"
    return F.like(folded_text, fold_text(F.lit(pattern)))


def fold_text_sql(text: str) -> str:
    """Return the SQL equivalent of ``fold_text``, for use in SQL function bodies."""
    accented, unaccented = _build_accent_mapping()
    return rf"regexp_replace(translate(lower({text}), '{accented}', '{unaccented}'), r'\p{{Mn}}', '')"


def _validate_keyword(keyword: str) -> None:
    if not _strip_accents(keyword):
        raise ValueError("a search keyword must not be empty")


def _is_ascii(text: Column | str) -> Column:
    return F.octet_length(text) == F.length(text)


def _strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return all precomposed accented characters and their base characters, in matching order.

    Lowercasing produces the Greek final sigma depending on position, so it maps to regular sigma.
    """
    mapping = {"ς": "σ"}
    for char in filter(
        unicodedata.decomposition, map(chr, range(_MAX_ACCENTED_CODE_POINT + 1))
    ):
        base = _strip_accents(char)
        if len(base) == 1 and base != char:
            mapping[char] = base
    return "".join(mapping), "".join(mapping.values())
