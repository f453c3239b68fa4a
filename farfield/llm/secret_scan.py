"""Detect credentials in text using known patterns and a compression-based novelty score.

Identifiers and phrases compress well once zstandard has seen the surrounding text and a dictionary
of common identifiers. Randomly generated keys do not. A string in a sensitive context is therefore
reported, regardless of format, if its marginal compressed size is close to its raw size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.llm.texts import kernel_column, text_or_empty, with_kernel_columns

# Known secret formats as (regex, minimum capture group length). The full match is reported.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
NOVEL_KIND = "novel"
SECRET_KINDS = (*SECRET_PATTERNS, NOVEL_KIND)

# Marks the text that follows as sensitive: a credential keyword, a URL username, or a key prefix.
SENSITIVE_KEYWORD_PATTERN = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|credential|bearer|authorization|signature|private"
    r"|session|cookie|(?:key|auth|salt)s?\b|key_)|://[^\s/:@]{1,64}:|\b(?:gh[pousr]_|xox[abpr]-|[sr]k[-_])"
)
CANDIDATE_PATTERN = r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]+={0,2}"
PLAIN_WORDS_PATTERN = (
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z])[_/-]|[_/-])++[A-Z]*+=*|[A-Z]+=*|[0-9_/-]+=*"
)

# Separators within a multiline key: whitespace, quotes, escaped newlines and concatenation operators.
LINE_GAP_PATTERN = r"""(?:\\+[nrt]|["'`]\s*[,+.]\s*(?=b?["'`])|b(?=["'])|[\s"'`\\])*+"""

# Values following a sensitive keyword that are scored in full, including punctuation.
URL_PASSWORD_PATTERN = r"([^\s/]+)@"
ASSIGNMENT_PATTERN = (
    r"""[\w-]{0,64}+["'\]]{0,2}(?:\x20*(?:=>|:=|[:=])\x20*|(?:\x20is)?\x20+(?=["'`]))"""
    r"""(?:"((?:\\.|[^"\\\n])*+)"|'((?:\\.|[^'\\\n])*+)'|`([^`\n]*+)`"""
    r"""|((?:(?!\\[nr])[^\s"'`,;:()\[\]{}<>])++)(?![(\[{:]))"""
)
# Values to ignore: phrases, dotted names, numbers and placeholders.
PLAIN_VALUE_PATTERN = (
    r"(?:(?:[^\WA-Z\d_]++|[A-Z][^\WA-Z\d_]++|[A-Z]++|\d++)(?![^\W_])|[\s.,:;!?'_/-])*+"
    r"|\$?\{.*\}|<.*>|\$[A-Z_]+"
)

# Words commonly used in identifiers and placeholders in code and configuration.
COMMON_IDENTIFIERS = """
    access account address admin application argument authentication authorization base64 bucket
    cache callback certificate change_me changeme client config configuration connection content
    context controller credentials current database default description development directory dummy
    encryption endpoint environment example expiration factory file function generate getenv handler
    header here hidden identifier index insert instance interface internal length local localhost
    login manager message method name number object options parameter password path placeholder
    private production profile project property provider public redacted refresh region replace
    request required resource response sample secret security server service session settings sha256
    signature storage string system test timeout token type undefined update user username utf8
    validate value variable version your 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
""".split()

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
SPANS_SCHEMA = (
    "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, novelty: DOUBLE>>"
)

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class NoveltyRules:
    """Thresholds for flagging a string that matches no known secret pattern.

    The string must have at least ``min_length`` characters, start within ``reach`` characters of a
    sensitive keyword, and add at least ``min_novelty`` compressed bytes per character to the
    ``context`` characters on each side. URL passwords and values assigned to sensitive names are
    scored in full, regardless of character set, if they have at least ``min_value_length`` characters.
    """

    min_length: int = 16
    reach: int = 48
    context: int = 256
    min_novelty: float = 0.7
    identifiers: Sequence[str] = tuple(COMMON_IDENTIFIERS)
    min_value_length: int = 8


class SecretScanner:
    """Per-task scanner holding the compiled regexes and a dictionary-based zstandard compressor."""

    def __init__(self, rules: NoveltyRules):
        self.rules = rules
        self.shapes = {
            kind: re.compile(pattern, re.ASCII)
            for kind, (pattern, _) in SECRET_PATTERNS.items()
        }
        self.sensitive = re.compile(SENSITIVE_KEYWORD_PATTERN, re.ASCII)
        self.candidate = re.compile(CANDIDATE_PATTERN)
        self.gap, self.url_password, self.assigned = map(
            re.compile, (LINE_GAP_PATTERN, URL_PASSWORD_PATTERN, ASSIGNMENT_PATTERN)
        )
        words = "_".join(rules.identifiers)
        dict_content = (
            f"{words.upper()} {words.title().replace('_', '')} {words}".encode()
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            level=15, dict_data=dictionary, write_content_size=False
        )

    def suspects(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Yield the index and text of each row matching any pattern, using one vectorized Arrow pass."""
        combined_pattern = "|".join(
            [
                SENSITIVE_KEYWORD_PATTERN,
                *(pattern for pattern, _ in SECRET_PATTERNS.values()),
            ]
        )
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, combined_pattern)
        ):
            yield row_index, texts[row_index].as_py()

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context, excluding its other occurrences."""
        candidate = text[start:end]
        context_size = self.rules.context
        context = (
            text[end : end + context_size] + text[max(0, start - context_size) : start]
        ).replace(candidate, "")
        baseline_size, combined_size = (
            len(self.compressor.compress(f"{context}{s}".encode()))
            for s in ("", candidate)
        )
        return (combined_size - baseline_size) / len(candidate)

    def spans(self, text: str) -> list[Span]:
        findings = []
        covered = np.zeros(len(text), dtype=bool)
        for kind, pattern in self.shapes.items():
            for match in pattern.finditer(text):
                if len(match[1]) >= SECRET_PATTERNS[kind][1]:
                    findings.append(
                        (kind, *match.span(), self.novelty(text, *match.span(1)))
                    )
                    covered[match.start() : match.end()] = True
        next_line_start = None
        for start, end in (*self._values(text), *self._candidates(text)):
            if not covered[start:end].all():
                novelty = self.novelty(text, start, end)
                # The last line of a multiline key can be too short to score, so flag it if the previous line was flagged.
                is_last_line = (
                    start == next_line_start and end - start < self.rules.min_length
                )
                if novelty >= self.rules.min_novelty or is_last_line:
                    findings.append((NOVEL_KIND, start, end, novelty))
                    covered[start:end], next_line_start = (
                        True,
                        self.gap.match(text, end).end(),
                    )
        return sorted(findings, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    def _values(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of URL passwords and values assigned to sensitive names, skipping plain words."""
        position = 0
        for keyword_match in self.sensitive.finditer(text):
            in_url = keyword_match[0].startswith("://")
            pattern = self.url_password if in_url else self.assigned
            if (in_url or keyword_match.start() >= position) and (
                value_match := pattern.match(text, keyword_match.end())
            ):
                start, position = value_match.span(value_match.lastindex)
                value = text[start:position]
                if position == value_match.end():
                    value = value.rstrip(".")
                is_plain = re.fullmatch(PLAIN_VALUE_PATTERN, value) or re.fullmatch(
                    PLAIN_WORDS_PATTERN, value
                )
                if len(value) >= self.rules.min_value_length and not is_plain:
                    yield start, start + len(value)

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of long strings near a sensitive keyword. Each extends the search window for multiline keys."""
        position, next_line_start = 0, None
        for keyword_match in self.sensitive.finditer(text):
            position = max(position, keyword_match.start())
            window_end = keyword_match.end() + self.rules.reach
            while match := self.candidate.search(text, position, window_end + 1):
                start, position = self.candidate.match(text, match.start()).span()
                candidate = text[start:position]
                gap = self.gap.match(text, position)
                is_long = len(candidate) >= self.rules.min_length
                ends_line = "\n" in gap[0] or r"\n" in gap[0] or gap.end() == len(text)
                # The last line of a multiline key may be shorter than min_length.
                if (
                    is_long or (start == next_line_start and ends_line)
                ) and not re.fullmatch(PLAIN_WORDS_PATTERN, candidate):
                    window_end = max(window_end, position + 2, gap.end())
                    next_line_start = None
                    if is_long and ends_line:
                        next_line_start = gap.end()
                    yield start, position


def find_secrets(
    docs: DataFrame, rules: NoveltyRules = NoveltyRules(), text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column containing an array of ``kind, start, end, novelty`` structs.

    Offsets are in code points, and ``end`` is exclusive. Spans of different kinds may overlap; they
    are sorted by start, then in ``SECRET_KINDS`` order. Null and empty texts yield no spans, and long
    texts are not truncated. All rows, including duplicates, and all other columns are preserved; an
    existing ``secrets`` column is replaced.
    """

    def kernel(texts: pa.Array) -> dict:
        scanner = SecretScanner(rules)
        spans_by_row = [[]] * len(texts)
        for row_index, row_text in scanner.suspects(texts):
            spans_by_row[row_index] = scanner.spans(row_text)
        return {"secrets": pa.array(spans_by_row, pa.list_(SPAN_TYPE))}

    return with_kernel_columns(docs, text_or_empty(text), kernel, SPANS_SCHEMA)


def redact_secrets(
    docs: DataFrame,
    rules: NoveltyRules = NoveltyRules(),
    text: str = "text",
    length: str | None = None,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets with ``replacement``, merging overlapping spans, and update the ``length`` column if present.

    All rows and columns are preserved. Rows without secrets, including null texts, are unchanged.
    """

    def kernel(texts: pa.Array) -> dict:
        scanner = SecretScanner(rules)
        redacted_texts = [None] * len(texts)
        for row_index, row_text in scanner.suspects(texts):
            segments, position = [], 0
            for _, start, end, _ in scanner.spans(row_text):
                if start >= position:
                    segments.append(row_text[position:start])
                position = max(position, end)
            redacted_texts[row_index] = (
                replacement.join([*segments, row_text[position:]]) if segments else None
            )
        return {"changed": pa.array(redacted_texts, pa.string())}

    redacted_col = kernel_column(text_or_empty(text), kernel, "changed STRING")[
        "changed"
    ]
    updates = {text: redacted_col} | (
        {length: F.length(redacted_col)} if length in docs.columns else {}
    )
    return docs.withColumns(
        {name: F.coalesce(value, F.col(name)) for name, value in updates.items()}
    )
