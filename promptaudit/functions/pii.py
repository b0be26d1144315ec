"""Regex rules to detect, extract, locate and redact personally identifiable information (PII).

A scan returns one integer bitmask (`hits`) per text, with one bit per rule. Jobs scan first and
shuffle the bitmask instead of the text; `labels` decodes it into label names at the end.
"""

from collections.abc import Callable, Collection
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    when,
)

from promptaudit.functions.flags import matching_flag_names
from promptaudit.functions.text import contains_match, find_all, replace_all

# The seven PII types that block a request, in the order they are logged.
PATTERNS = {
    "SSN": r"\b\d{3}-\d{2}-\d{4}\b",
    "Email": r"\b[\w.-]+@[\w.-]+\.\w+\b",
    "Phone": r"\(?\d{3}\)?[\s.-]\d{3}[\s.-]\d{4}",
    "Credit card": r"\b\d{4}[\s-]\d{4}[\s-]\d{4}[\s-]\d{4}\b",
    "Bank account": r"\b\d{3}-\d{3}-\d{4}\b",
    "Routing number": r"(?i)\brouting\s+number\b",
    "Account number": r"(?i)account\s+number[\s:]+[\d-]+",
}
LABELS = tuple(PATTERNS)
# PII types whose values uniquely identify a person.
IDENTIFYING_LABELS = ("SSN", "Email", "Credit card")
NO_LABELS = "none"
REDACTED = "[REDACTED]"

_LABEL_BITS = {label: 1 << position for position, label in enumerate(LABELS)}

# Regexes used at runtime: group 1 is skipped text, group 2 the match. The plain Email pattern
# restarts at every word boundary in a run like "a.a.a.a", which takes quadratic time on a pasted
# blob. The optimized pattern finds the same matches but tries each run only once.
_SEARCH_PATTERNS = {label: f"()({pattern})" for label, pattern in PATTERNS.items()} | {
    "Email": r"(\G(?<=\w)|(?<![\w.-])[.-]*+)([\w.-]++@[\w.-]+\.\w++)"
}


def _build_prefilters(text: Column) -> list[tuple[Column, tuple[str, ...]]]:
    """Return (prefilter, labels) pairs that cheaply rule out most texts with no false negatives."""
    return [
        (text.contains("@"), ("Email",)),
        (
            contains_match(text, r"\d\d[\s.-]\d{4}"),
            ("SSN", "Phone", "Credit card", "Bank account"),
        ),
        (text.rlike("(?i)number"), ("Routing number", "Account number")),
    ]


def scan_pii(text: Column) -> Column:
    """Return the bitmask of matching rules: 0 if there is no PII, null if the text is null."""

    def match_bit(label: str) -> Column:
        return when(
            contains_match(text, _SEARCH_PATTERNS[label]), _LABEL_BITS[label]
        ).otherwise(0)

    group_masks = [
        when(prefilter, reduce(add, map(match_bit, group))).otherwise(0)
        for prefilter, group in _build_prefilters(text)
    ]
    return when(text.isNotNull(), reduce(add, group_masks))


def with_pii_hits(df: DataFrame, text_column: str) -> DataFrame:
    """Add the `hits` bitmask column, scanning each text once regardless of downstream use.

    Spark inlines a computed column's expression into every filter on it, but not when the column
    is generator output. Exploding a single-element array therefore prevents repeated scans.
    """
    return df.withColumn("hits", explode(array(scan_pii(col(text_column)))))


def has_label(hits: Column, label: str) -> Column:
    return hits.bitwiseAND(_LABEL_BITS[label]) != 0


def labels(hits: Column) -> Column:
    """Decode the bitmask into an array of labels in rule order, preserving nulls."""
    matched_labels = matching_flag_names(
        {label: has_label(hits, label) for label in LABELS}
    )
    return when(hits.isNotNull(), matched_labels)


def candidate_labels(text: Column, labels_to_check: Collection[str]) -> Column:
    """Return labels whose prefilter passes; cheaper than a scan if `extract_matches` follows."""
    prefilters = {
        label: prefilter
        for prefilter, group in _build_prefilters(text)
        for label in group
    }
    return matching_flag_names({label: prefilters[label] for label in labels_to_check})


def label_count(hits: Column) -> Column:
    return bit_count(hits).cast("bigint")


def label_text(hits: Column) -> Column:
    """Format the bitmask as a raw log label string, such as 'SSN, Email' or 'none'."""
    names = [when(has_label(hits, label), label) for label in LABELS]
    return when(hits == 0, NO_LABELS).when(hits != 0, concat_ws(", ", *names))


def parse_labels(text: Column) -> Column:
    """Parse label text into trimmed, non-empty entries, keeping duplicates and unknown labels."""
    entries = find_all(text, r"[^,\s](?:[^,]*[^,\s])?")
    is_none_marker = contains_match(text, rf"(?i)\A\s*+{NO_LABELS}\s*+\z")
    return when(~is_none_marker, entries).otherwise(array())


def extract_matches(text: Column, label: Column) -> Column:
    """Return an array of substrings matching the rule for `label`, from left to right."""
    return _dispatch_by_label(label, lambda pattern: find_all(text, pattern, 2))


def split_after_matches(text: Column, label: Column) -> Column:
    """Split the text after each rule match, so cumulative lengths give the match end offsets."""
    return _dispatch_by_label(
        label, lambda pattern: find_all(text, rf"\G(?s:.*?){pattern}")
    )


def _dispatch_by_label(label: Column, build_expr: Callable[[str], Column]) -> Column:
    """Build one branch per rule, since a non-literal regex would be recompiled for each row."""
    return coalesce(
        *(
            when(label == name, build_expr(pattern))
            for name, pattern in _SEARCH_PATTERNS.items()
        )
    )


def redact(text: Column) -> Column:
    """Redact all PII matches, applying each rule to the previous rule's output."""
    redacted = text
    for pattern in _SEARCH_PATTERNS.values():
        redacted = replace_all(redacted, pattern, f"$1{REDACTED}")
    may_contain_pii = reduce(
        or_, (prefilter for prefilter, _ in _build_prefilters(text))
    )
    return when(may_contain_pii, redacted).otherwise(text)
