"""Detect credentials in text, including inside nested encodings.

The scan is a breadth-first search from the original text. Each layer is scanned, and anything decoded from it
is added to a worklist until the list is empty. Layers are deduplicated by source span and content, which
breaks cycles and skips decodings that differ only in order. Findings are mapped back to the original text.

Rows are scanned independently, so there is no shuffle. A vectorised regex prefilter on each batch skips
texts that contain neither a secret nor anything to decode.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.decoding import ANY_ENCODING, Layer, inner_layers
from loanbook.llm.tasks import batch_udf, sanitize_text


class Rule(NamedTuple):
    """A secret detection rule. The pattern must be valid in both Python and RE2, with one capture group for the value.

    A match is reported only if that value has at least `min_length` characters.
    """

    kind: str
    pattern: str
    min_length: int


class Finding(NamedTuple):
    """A detected secret at code point offsets [`start`, `end`), with its `encodings` listed outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


# A value assigned to a credential keyword, a cloud access key id, and a long hexadecimal key.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 20),
    Rule("hex", r"([0-9a-f]{24,})", 24),
)
FINDINGS_TYPE = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)
REDACTED = "[REDACTED]"

# Each text's decoding budget is a fixed character count plus a multiple of its length. A layer may use half of the
# remaining budget. A larger one, such as a decompression bomb, is reported as `UNSCANNED` rather than assumed safe.
UNFOLDED_CHARS, UNFOLDED_FACTOR = 2**24, 64
UNSCANNED = "unscanned"

_BATCH_BYTES = 2**23


def with_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `secrets`, the `Finding`s in each row's full `text`, sorted by start, rule and end.

    Within a layer, each rule's matches are leftmost and non-overlapping. A null or empty text has no
    findings. Every row is kept, including duplicates, and an existing `secrets` column is overwritten.
    """
    scan_udf = batch_udf(
        docs.sparkSession, partial(_scan_batch, rules), FINDINGS_TYPE, _BATCH_BYTES
    )
    return docs.withColumn("secrets", scan_udf(sanitize_text("text")))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, length_column: str | None = None
) -> DataFrame:
    """Replace every finding in `text` with `REDACTED`, merging overlapping findings.

    `length_column`, if given, is set to the new character count for redacted rows. All other values,
    including null texts, are unchanged.
    """

    def redact(texts: pa.Array) -> list[str | None]:
        scanned = zip(texts, _scan_batch(rules, texts), strict=True)
        return [
            (
                REDACTED.join(_split_around_findings(text.as_py(), findings))
                if findings
                else None
            )
            for text, findings in scanned
        ]

    # The UDF returns null for unchanged texts to avoid serialising them back to the JVM.
    redacted_text: Column = batch_udf(
        docs.sparkSession, redact, "string", _BATCH_BYTES
    )(sanitize_text("text"))
    length_update = (
        {length_column: F.coalesce(F.length(redacted_text), length_column)}
        if length_column
        else {}
    )
    return docs.withColumns(
        {"text": F.coalesce(redacted_text, "text"), **length_update}
    )


def find_secrets(text: str, rules: Sequence[Rule] = RULES) -> list[Finding]:
    """Return the findings in one text. A finding detected in several layers keeps the outermost layer's encodings."""
    findings: dict[tuple[int, int, int], Finding] = {}
    worklist = deque([Layer.of_document(text)])
    seen = set()
    budget = UNFOLDED_CHARS + UNFOLDED_FACTOR * len(text)
    while worklist:
        layer = worklist.popleft()
        for rule_idx, rule in enumerate(rules):
            for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                if len(match[1]) >= rule.min_length:
                    start, end = layer.span(*match.span())
                    findings.setdefault(
                        (start, rule_idx, end),
                        Finding(rule.kind, start, end, layer.encodings),
                    )
        for decoded in inner_layers(layer, lambda: budget // 2 + 1):
            start, end = decoded.span(0, len(decoded.text))
            if (dedup_key := (start, end, hash(decoded.text))) in seen:
                continue
            seen.add(dedup_key)
            within_budget, budget = len(decoded.text) <= budget // 2, max(
                budget - len(decoded.text), 0
            )
            if within_budget:
                worklist.append(decoded)
            else:
                findings.setdefault(
                    (start, len(rules), end),
                    Finding(UNSCANNED, start, end, decoded.encodings),
                )
    return [findings[key] for key in sorted(findings)]


def _scan_batch(rules: Sequence[Rule], texts: pa.Array) -> list[list[Finding]]:
    scan_mask = pc.match_substring_regex(texts, ANY_ENCODING)
    scan_mask = pc.or_(
        scan_mask,
        pc.match_substring_regex(texts, "|".join(rule.pattern for rule in rules)),
    )
    pairs = zip(texts, scan_mask.to_pylist(), strict=True)
    return [
        find_secrets(text.as_py(), rules) if needs_scan else []
        for text, needs_scan in pairs
    ]


def _split_around_findings(text: str, findings: Sequence[Finding]) -> Iterator[str]:
    """Yield the segments of `text` before, between and after its findings."""
    position = 0
    for i, finding in enumerate(findings):
        if i == 0 or finding.start >= position:
            yield text[position : finding.start]
        position = max(position, finding.end)
    yield text[position:]
