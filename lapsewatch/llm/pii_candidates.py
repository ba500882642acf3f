"""Rule-based PII detection, candidate span generation and feature extraction for the span classifier."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_card_number(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_ipv4_address(value: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in value.split(".")]
    return len(parts) == 4 and all(
        len(part) <= 3 and part.isdigit() and int(part) <= 255 for part in parts
    )


# Rule-based detectors that need no model, as (pattern, validator) pairs. The lookbehind and the
# optional domain do not affect the results; they keep matching linear on long runs of digits or letters.
_STRICT_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9]([ -]?[0-9])++"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

_AT_PATTERN = r"(?: ?[\[(](?i:at)[\])] ?| @ )"
_DOT_PATTERN = r"(?: ?[\[(](?i:dot)[\])] ?|\.)"

# High-recall patterns. Matches can overlap and include order numbers, dates, versions and checksums.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in [
        (
            "email",
            rf"(?<![\w.+-])([\w.+-]++{_AT_PATTERN}[\w-]+(?:{_DOT_PATTERN}[\w-]+)+)",
        ),
        ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        ("card", r"(?<![\w-])(\d(?:[ .-]?\d){11,18})(?!\w)"),
        ("card", r"(?<!\w)(\d{13,19})(?!\w)"),
        ("phone", r"(?<![\w.+(-])([+(]?\d(?:[ ()./-]{0,2}\d){6,14})(?!\w)"),
        ("iban", r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        ("national_id", r"(?<![\w-])(\d{3}[ -]?\d{2}[ -]?\d{4})(?![\w-])"),
        ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d|[A-Z]{20})([\w+/-]{16,}+={0,2})"),
        ("secret", r"[=:] ?[\"']?([^\s\"',;=:]{7,}[^\s\"',;=:.])"),
    ]
]

# Any line containing a rule-based or candidate span matches this pattern, so other lines can be skipped.
PREFILTER_PATTERN = r"[0-9@=:]|[\[(](?i:at)[\])]|[A-Z]{20}"
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)

# Keywords that typically precede each kind of PII, or a non-PII value ("harmless").
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client"),
    "card": ("card", "visa", "mastercard", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "secret": (
        "token",
        "secret",
        "password",
        "passwd",
        "key",
        "bearer",
        "passwort",
        "contraseña",
    ),
    "harmless": (
        "order",
        "invoice",
        "isbn",
        "version",
        "date",
        "total",
        "commit",
        "sha",
        "checksum",
        "serial",
        "name",
    ),
}

# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "eyJ",
)

_CONTEXT_CHARS = 32
_DATE_REGEX = re.compile(
    r"\d{4}[./-]\d\d[./-]\d\d\b|\d\d?[./-]\d\d?[./-]\d{4}\b|[12]\d{3}-[12]\d{3}$"
)


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that matches the prefilter."""
    end = 0
    while match := _PREFILTER_REGEX.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the rule-based spans (leftmost, non-overlapping per kind) and the candidates they do not fully cover."""
    rule_spans, candidates = [], set()
    for bounds in find_candidate_lines(text):
        for kind, (pattern, is_valid) in _STRICT_DETECTORS.items():
            rule_spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, *bounds)
                if is_valid(match[0])
            ]
        for kind, pattern in _CANDIDATE_PATTERNS:
            candidates.update(
                Span(kind, *match.span(1)) for match in pattern.finditer(text, *bounds)
            )
    covered = coverage_mask(text, rule_spans)
    return sort_spans(rule_spans), sort_spans(
        [span for span in candidates if not all(covered[span.start : span.end])]
    )


def coverage_mask(text: str, spans: list[Span]) -> bytearray:
    """Return a mask with 1 for each code point covered by a span."""
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return covered


def features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    digits = extract_digits(value)
    digit_groups = re.findall(r"[0-9]+", value) or [""]
    length = len(value)
    char_counts = Counter(value)
    shape_features = [
        length,
        len(digits),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        len(digits) / length,
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        sum(char_counts[vowel] for vowel in "aeiouAEIOU") / length,
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
        *(char_counts[separator] for separator in " -.:/(_"),
    ]
    format_checks = [
        value[0] in "+(0",
        _is_card_number(value),
        span.kind == "iban" and iban_remainder(value) == 1,
        value.startswith(KEY_PREFIXES),
        value.startswith(("978", "979")),
        _DATE_REGEX.match(value) is not None,
    ]
    preceding_words = set(re.findall(r"[^\W\d_]+", left_context.lower())[-3:])
    context_features = [
        *(
            not preceding_words.isdisjoint(keywords)
            for keywords in CONTEXT_KEYWORDS.values()
        ),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        text.startswith(('"', "'"), span.end),
    ]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        *shape_features,
        *format_checks,
        *context_features,
    ]
