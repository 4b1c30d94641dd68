"""Parsers that expand an anchor match into a candidate PII span.

Each parser takes the text, the anchor's ``start`` and ``end`` offsets, and ``floor``, the lowest offset the span may
start at. It returns None if the text doesn't match its format.
"""

from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

DIGITS = frozenset(digits)
UPPERCASE_ALPHANUMERIC = frozenset(ascii_uppercase) | DIGITS
ALPHANUMERIC = frozenset(ascii_letters) | DIGITS
EMAIL_LOCAL_CHARS = ALPHANUMERIC | set("._%+-")
DOMAIN_LABEL_CHARS = ALPHANUMERIC | {"-"}
TOKEN_CHARS = DOMAIN_LABEL_CHARS | {"_"}
PHONE_CHARS = DIGITS | set(" ().-")
SECRET_CHARS = TOKEN_CHARS | set("+/=.~!@#$%^*")
URL_CHARS = TOKEN_CHARS | set(".~:/?#@!$&*+,;=%")
KEYWORD_SEPARATORS = frozenset(" \t\"':=#.")


class Candidate(NamedTuple):
    """A candidate span and whether it passed validation for its PII type."""

    start: int
    end: int
    valid: bool = True


def email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an email address: a local part, ``@`` and at least two domain labels."""
    span_start = start
    while span_start > floor and text[span_start - 1] in EMAIL_LOCAL_CHARS:
        span_start -= 1
    label_ends = _find_run_ends(text, end, DOMAIN_LABEL_CHARS, ".")
    return (
        Candidate(span_start, label_ends[-1])
        if span_start < start and len(label_ends) > 1
        else None
    )


def ip_address(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    ends = _find_run_ends(text, start, DIGITS, ".", most=4)
    if len(ends) < 4:
        return Candidate(start, ends[0], valid=False)
    octets = [octet.lstrip("0") for octet in text[start : ends[-1]].split(".")]
    return Candidate(
        start,
        ends[-1],
        all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a card number: 16 to 19 digits passing the Luhn check, optionally separated by single spaces or hyphens."""
    end = _find_run_ends(text, start, DIGITS, " -")[-1]
    number = text[start:end].replace(" ", "").replace("-", "")
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(number))
    )
    return Candidate(start, end, 16 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0)


def phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a phone number: ``+`` and 8 to 15 digits.

    Spaces, parentheses, dots and hyphens are allowed after the first digit.
    """
    if text[end : end + 1] not in DIGITS:
        return None
    number = text[end : _skip_chars(text, end, PHONE_CHARS)].rstrip(" ().-")
    return Candidate(start, end + len(number), 8 <= sum(map(str.isdigit, number)) <= 15)


def private_url(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a URL that has user info before its host or a credential in its query string."""
    body = text[end : _skip_chars(text, end, URL_CHARS)].rstrip(".,;:!?")
    params = body.partition("?")[2].lower().split("&")
    has_secret = any(
        param.partition("=")[0] in (*SECRET_KEYWORDS, "sig", "key")
        for param in params
        if "=" in param
    )
    return Candidate(
        start,
        end + len(body),
        has_secret or "@" in body.partition("/")[0].partition("?")[0],
    )


def assigned_secret(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse the secret after a keyword and ``=`` or ``:``. An alphabetic value after a colon is treated as prose."""
    span_start = _skip_chars(text, end, KEYWORD_SEPARATORS)
    separator = text[end:span_start]
    if separator.strip(" \t\"'") not in ("=", ":"):
        return None
    value = text[span_start : _skip_chars(text, span_start, SECRET_CHARS)].rstrip(".")
    return Candidate(
        span_start,
        span_start + len(value),
        len(value) >= 6 and ("=" in separator or not value.isalpha()),
    )


def issued_key(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an API key identified by a known provider prefix."""
    key_format = API_KEY_FORMATS.get(text[start:end])
    if not key_format or not _is_word_start(text, start):
        return None
    span_end = _skip_chars(text, end, key_format[0])
    return Candidate(start, span_end, span_end - end >= key_format[1])


def iban(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse the IBAN after a keyword.

    Matches the longest sequence of uppercase alphanumeric groups with 15 to 34 characters and a valid mod-97 checksum.
    """
    span_start = _skip_chars(text, end, KEYWORD_SEPARATORS)
    window = text[span_start : span_start + 2 * 34]
    for group_end in reversed(_find_run_ends(window, 0, UPPERCASE_ALPHANUMERIC, " ")):
        code = window[:group_end].replace(" ", "")
        if 15 <= len(code) <= 34 and code[:2].isalpha() and _is_word_start(text, start):
            if (
                int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97
                == 1
            ):
                return Candidate(span_start, span_start + group_end)
    return None


def cued_number(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an identifier with at least five digits that follows a keyword."""
    if not _is_word_start(text, start):
        return None
    id_start = _skip_chars(text, end, KEYWORD_SEPARATORS)
    id_end = (
        _find_run_ends(text, id_start, UPPERCASE_ALPHANUMERIC, "-") or [id_start]
    )[-1]
    return (
        Candidate(id_start, id_end, sum(map(str.isdigit, text[id_start:id_end])) >= 5)
        if id_end > id_start
        else None
    )


def _skip_chars(text: str, pos: int, allowed: frozenset[str]) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _find_run_ends(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> list[int]:
    """Return the end offsets of consecutive runs of allowed characters, delimited by single separators."""
    ends = []
    while len(ends) != most and (end := _skip_chars(text, pos, allowed)) > pos:
        ends.append(end)
        if end == len(text) or text[end] not in separators:
            break
        pos = end + 1
    return ends


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "ssh://",
    "postgres://",
    "postgresql://",
    "mysql://",
    "mongodb://",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
)
ACCOUNT_KEYWORDS = (
    "account",
    "account no",
    "account number",
    "acct",
    "ssn",
    "mrn",
    "patient id",
    "passport no",
)

# Maps each known API key prefix to the allowed characters and minimum length of the rest of the key.
API_KEY_FORMATS = {
    "AKIA": (UPPERCASE_ALPHANUMERIC, 16),
    "ghp_": (ALPHANUMERIC, 20),
    "sk-": (TOKEN_CHARS, 20),
    "xoxb-": (TOKEN_CHARS, 20),
}

# (PII type, parser, lowercase anchors that trigger the parser)
PARSERS = (
    ("email", email, "@"),
    ("ip", ip_address, digits),
    ("card", card, digits),
    ("phone", phone, "+"),
    ("url", private_url, SCHEMES),
    ("secret", assigned_secret, SECRET_KEYWORDS),
    ("secret", issued_key, [prefix.lower() for prefix in API_KEY_FORMATS]),
    ("account", iban, ["iban"]),
    ("account", cued_number, ACCOUNT_KEYWORDS),
)
KINDS = tuple(dict.fromkeys(kind for kind, _, _ in PARSERS))
