"""Sentence-based licence detection (German, Manabe and Inoue, 2010) using Spark expressions.

Text is split into sentences, which are normalised and mapped to the identifiers of known licence
sentences. The identifier sequence is then matched against ordered rules. The scan is a single
projection, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.llm.batches import sanitize_text
from packhouse.llm.license_rules import CUES, RULES, SENTENCE_PATTERNS, LicenseRule

# Terminal punctuation (except in "v. 2.0"), or a line of only whitespace and comment markers.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r#*/;]*+\n"

_IDENTIFIER = re.compile(r"\w[\w.-]*")


def scan_licenses(
    documents_df: DataFrame,
    text_column: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = CUES,
) -> DataFrame:
    """Scan the full text of each document and add columns describing the detected licences.

    ``license_sentences`` lists the identifiers of matched sentences in text order, ignoring any
    unrelated sentences between them. ``licenses`` lists the distinct matched licences in rule
    order. ``license`` and ``license_category`` describe the first of these.

    Texts with no licence, including null or empty ones, produce empty arrays and nulls. All rows
    are preserved, and existing columns with these names are overwritten. Each of the ``sentences``
    must contain one of the ``cues``.
    """
    cue_pattern = "(?i)" + "|".join(map(re.escape, cues))
    text = sanitize_text(text_column)
    candidates = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(cue_pattern)
    )
    pattern_indices = F.transform(
        candidates,
        lambda sentence: _find_pattern_indices(
            _normalise_sentence(sentence), list(sentences.values())
        ),
    )
    identifiers = _lookup_names(F.flatten(pattern_indices), list(sentences))
    license_sentences = F.when(text.rlike(cue_pattern), identifiers).otherwise(
        F.array()
    )

    sequence = F.concat(F.array_join("license_sentences", "_ "), F.lit("_ _"))
    rule_indices = F.array_sort(
        _find_pattern_indices(sequence, [_rule_to_regex(rule) for rule in rules])
    )
    first_rule_index = F.get("licenses", 0)
    license_names = [rule.license for rule in rules]
    return (
        documents_df.withColumn("license_sentences", license_sentences)
        .withColumn("licenses", rule_indices)
        .withColumns(
            {
                "licenses": F.array_distinct(
                    _lookup_names(F.col("licenses"), license_names)
                ),
                "license": F.get(F.lit(license_names), first_rule_index),
                "license_category": F.get(
                    F.lit([rule.category for rule in rules]), first_rule_index
                ),
            }
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Lowercase a sentence and collapse whitespace, comment markers and punctuation to spaces."""
    expanded = F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later")
    words = F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " ")
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _find_pattern_indices(text: Column, patterns: Sequence[str]) -> Column:
    """Return the pattern index of each match in text order; earlier patterns take precedence."""
    combined_pattern = rf"\b(?:{'|'.join(patterns)})\b"

    def get_pattern_index(matched_text: Column) -> Column:
        conditions = (matched_text.rlike(f"^(?:{pattern})$") for pattern in patterns)
        return F.coalesce(
            *(F.when(condition, index) for index, condition in enumerate(conditions))
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(combined_pattern), 0), get_pattern_index
    )


def _rule_to_regex(rule: LicenseRule) -> str:
    """Convert a rule to a regex over identifiers that are each followed by ``_`` and a space."""
    pattern = _IDENTIFIER.sub(
        lambda match: rf"(?:(?<!\S){re.escape(match[0])}_\s)", rule.sequence
    )
    return pattern.replace(" ", "")


def _lookup_names(indices: Column, names: list[str]) -> Column:
    return F.transform(indices, lambda index: F.get(F.lit(names), index))
