"""Rule-based PII matching, candidate span generation and feature extraction.

Every pattern runs in linear time, even on long or repetitive text.
"""

import re
import string
from collections.abc import Iterator

# (kind, start, end), with offsets in code points and the end exclusive.
Span = tuple[str, int, int]

RULE_BASED_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every match contains one of these triggers, so most of a text can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(](?:at|AT)[\])]| (?:dot|DOT) |[Pp]assword|PASSWORD"
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)
_SEARCH_RADIUS = 200

_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT|@) |@)"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)"
_DOMAIN = rf"[\w-]{{1,63}}(?:{_DOT}\w{{2,63}}){{1,4}}"
_AREA_CODE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
# (kind, pattern) pairs that favour recall. The first capture group is the candidate span.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in [
        ("mailbox", rf"(?<![\w.%+-])([\w.%+-]{{1,64}}{_AT}{_DOMAIN})"),
        ("host", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        ("account", r"(?<![0-9A-Za-z])([0-9]{12,19})(?![0-9A-Za-z])"),
        ("account", r"(?<![0-9])([0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])"),
        ("account", r"(?<![0-9])([0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"),
        ("account", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
        (
            "telephone",
            r"(?<![0-9A-Za-z])([+(]?[0-9][0-9 ()./-]{5,18}[0-9])(?![0-9A-Za-z])",
        ),
        ("telephone", rf"(?<![0-9])({_AREA_CODE}[0-9]{{3}}[ .-][0-9]{{4}})(?![0-9])"),
        (
            "ssn",
            r"(?<![0-9A-Za-z-])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9A-Za-z-])",
        ),
        (
            "birthdate",
            r"(?<![0-9./-])([0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4})(?![0-9])",
        ),
        (
            "birthdate",
            rf"\b((?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},) [0-9]{{4}})\b",
        ),
        ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])([0-9A-Za-z_+/-]{16,}={0,2})"),
        ("secret", r"(?:[Pp]assword|PASSWORD)\"? ?(?:[:=]|is) ?[\"']?([^\s\"']{4,64})"),
    ]
]
CANDIDATE_KINDS = tuple(dict.fromkeys(kind for kind, _ in _CANDIDATE_PATTERNS))

# Context keywords that indicate each kind of PII, and those that indicate a false positive.
PII_KEYWORDS = {
    "mailbox": ("email", "mail", "contact", "write"),
    "host": ("ip", "address", "client", "login"),
    "account": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "iban",
        "account",
        "karte",
        "tarjeta",
    ),
    "telephone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "birthdate": (
        "born",
        "birth",
        "dob",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": ("token", "key", "secret", "password", "bearer", "credential"),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "isbn",
        "sku",
        "serial",
        "ticket",
        "total",
        "timestamp",
    ),
    *(
        "version",
        "build",
        "commit",
        "sha",
        "checksum",
        "published",
        "updated",
        "available",
    ),
)
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4
_LETTER_RUN = re.compile(r"[^\W\d_]+")
_PUNCTUATION = " -./:(@_["
N_FEATURES = 21 + len(_PUNCTUATION)


def find_strict_pii_spans(text: str) -> list[Span]:
    """Find standard-format emails, IPs, card and phone numbers, ordered by kind and start.

    Matches are leftmost and don't overlap within a kind. Invalid matches are dropped entirely.
    """
    spans: list[Span] = []
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        # Scan backwards from the @ for the local part to avoid rescanning long words.
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        if is_email := start < match.start():
            spans.append(("email", start, match.end()))
        min_start = match.end() if is_email else match.start() + 1
    for kind, pattern, is_valid in (
        ("ip", _DOTTED_QUAD, _is_ip),
        (
            "card",
            _DIGIT_RUN,
            lambda found: 16 <= len(_extract_digits(found)) <= 19
            and passes_luhn(found),
        ),
        (
            "phone",
            _INTERNATIONAL_PHONE,
            lambda found: 8 <= len(_extract_digits(found)) <= 15,
        ),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Return the sorted, distinct spans matched by any candidate pattern. Spans may overlap."""
    spans = {
        (kind, *match.span(1))
        for start, end in _find_candidate_regions(text)
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text, start, end)
    }
    return sorted(spans)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return `N_FEATURES` features describing the candidate's format and surrounding context."""
    kind, start, end = span
    value = text[start:end]
    digits = _extract_digits(value)
    groups = re.findall(r"[^\W_]+", value) or [""]
    left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    words = _LETTER_RUN.findall(left_context.lower())[::-1][:_CONTEXT_WORDS]

    def score_proximity(keywords: tuple[str, ...]) -> int:
        return max(
            (_CONTEXT_WORDS - i for i, word in enumerate(words) if word in keywords),
            default=0,
        )

    return [
        CANDIDATE_KINDS.index(kind),
        len(value),
        len(digits),
        sum(map(str.islower, value)),
        sum(map(str.isupper, value)),
        len(set(value)),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        min(map(len, groups)),
        int(digits[:1] or -1),
        passes_luhn(digits),
        _passes_iban_check(value),
        all(character in string.hexdigits for character in value),
        "dot" in value.lower(),
        *map(value.count, _PUNCTUATION),
        score_proximity(PII_KEYWORDS[kind]),
        score_proximity(NON_PII_KEYWORDS),
        max(
            score_proximity(keywords)
            for other_kind, keywords in PII_KEYWORDS.items()
            if other_kind != kind
        ),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        left_context[-2:-1].isdigit() and not left_context[-1:].isspace(),
        text[end + 1 : end + 2].isdigit() and not text[end : end + 1].isspace(),
    ]


def passes_luhn(number: str) -> bool:
    """Return whether the number has a valid Luhn check digit."""
    digits = list(map(int, reversed(_extract_digits(number))))
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_iban_check(value: str) -> bool:
    iban = value.replace(" ", "")
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{8,30}", iban):
        return False
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _find_candidate_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint ranges covering every prefilter match, padded by `_SEARCH_RADIUS`."""
    start = end = 0
    for match in _PREFILTER_REGEX.finditer(text):
        if match.start() - _SEARCH_RADIUS > end:
            yield start, end
            start = match.start() - _SEARCH_RADIUS
        end = match.end() + _SEARCH_RADIUS
    yield start, end
