"""Classify URLs using host and path rules, falling back to a weighted term blocklist."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farfield.llm.texts import text_or_empty, with_kernel_columns

ALLOW, BLOCK = "allow", "block"

# A single match on any of these terms flags a page as adult, gambling, drug spam or piracy.
STRICT_TERMS = tuple(
    "camgirl casino cialis hentai keygen porn porno sexcam viagra warez xxx".split()
)

# Terms that only flag a page in combination, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult bet bets betting crack erotic escort jackpot lottery nude payday".split(),
        1.5,
    ),
    **dict.fromkeys("pills poker replica roulette sex slots spam torrent".split(), 1.5),
    **dict.fromkeys(
        "ads affiliate bonus dating loans pharmacy popup prize track webcam".split(),
        1.0,
    ),
    **dict.fromkeys("buy cash cheap click discount free hot win".split(), 0.5),
}

HOST_AND_PATH_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)")

SCHEMA = (
    "host STRING, path STRING, rule STRING, verdict STRING, "
    "strict_terms ARRAY<STRING>, soft_terms ARRAY<STRING>, soft_weight DOUBLE"
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds for blocking a URL.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft
    terms with a total weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


class UrlClassifier:
    """Classifies URLs using rules indexed by host and a single Aho-Corasick automaton for all terms."""

    def __init__(self, rules: Sequence[Rule], blocklist: TermBlocklist):
        self.vocabulary = blocklist
        self.rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self.rules.setdefault(_lower_ascii(rule.host), []).append(rule)
        self.most_labels = max((host.count(".") + 1 for host in self.rules), default=0)
        self.automaton = ahocorasick.Automaton()
        for term, weight in {
            **blocklist.soft,
            **dict.fromkeys(blocklist.strict),
        }.items():
            self.automaton.add_word(term.lower(), (term.lower(), weight))
        self.automaton.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", self.most_labels)
        host_rules = (
            self.rules.get(".".join(labels[start:]), ()) for start in range(len(labels))
        )
        matching_rules = (
            rule for rules in host_rules for rule in rules if path.startswith(rule.path)
        )
        return max(
            matching_rules,
            key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
            default=None,
        )

    def terms(self, url: str) -> dict[str, float | None]:
        """Map each matched term with no adjacent letter to its weight, or to None for a strict term."""
        text = f" {unquote(url).lower()} "
        matches = self.automaton.iter(text) if len(self.automaton) else ()
        return {
            term: weight
            for end_index, (term, weight) in matches
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        }

    def __call__(self, url: str) -> tuple:
        url_match = HOST_AND_PATH_PATTERN.search(url)
        host, path = (
            (_lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
        )
        rule = self.rule(host, path)
        terms = self.terms(url)
        strict_terms = sorted(term for term, weight in terms.items() if weight is None)
        soft_terms = sorted(terms.keys() - strict_terms)
        soft_weight = float(sum(terms[term] for term in soft_terms))
        meets_threshold = (
            len(soft_terms) >= self.vocabulary.min_soft_terms
            and soft_weight >= self.vocabulary.min_soft_weight
        )
        verdict = (
            rule.verdict
            if rule
            else BLOCK if strict_terms or meets_threshold else ALLOW
        )
        return (
            host,
            path,
            rule and rule.name,
            verdict,
            strict_terms,
            soft_terms,
            soft_weight,
        )


def _lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host, path, rule, verdict`` and the term matches ``strict_terms, soft_terms, soft_weight``.

    The longest matching rule takes precedence. Ties go to the longer host, then to block rules. If
    no rule matches, the blocklist is applied to the full URL, percent-decoded and lowercased, with
    no length limit. A URL that is null or lacks ``://`` gets an empty host and path. All input rows
    (including duplicates) and columns are preserved, except that the new columns replace existing
    ones of the same name.
    """
    classifier = UrlClassifier(rules, blocklist)
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(SCHEMA)))

    def classify_batch(urls: pa.Array) -> dict:
        results = pa.array(map(classifier, urls.to_pylist()), struct_type)
        return dict(zip(struct_type.names, results.flatten()))

    return with_kernel_columns(pages, text_or_empty(url_col), classify_batch, SCHEMA)
