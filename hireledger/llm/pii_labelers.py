"""Candidate PII span extraction, and the weak labelers that vote on each candidate.

Everything here is a column expression. A candidate is a struct of ``kind``, ``start``, ``end``, its ``value``, the
context ``before`` and ``after`` it, and a ``certain`` flag that is true for spans that pass the base rules.
"""

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireledger.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "name", "address", "birthdate")

# Context words that indicate the kind of the following span. Negative cues precede non-PII numbers and names.
CUES = {
    "email": "contact|e-?mail|mail|reach|write",
    "ip": "address|client|host|ip|ipv6|login",
    "card": "amex|card|carte|credit|debit|kreditkarte|mastercard|tarjeta|visa",
    "phone": "call|cell|dial|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone|whatsapp",
    "ssn": "social security|ssn|taxpayer",
    "iban": "account|bank|compte|cuenta|iban|konto",
    "name": "dear|dr|frau|herr|miss|mme|mr|mrs|ms|name|patient|prof|regards|señor|señora|signed|sincerely",
    "address": "address|deliver|lives|living|resides|ship",
    "birthdate": "birth|birthday|born|dob|geboren|nacida|nacido|naissance",
}
NEGATIVE_CUES = "build|invoice|isbn|item|model|order|part|ref|reference|release|serial|sku|ticket|tracking|version"

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice Amanda Ana Andreas Andrew Anna Anne Anthony Antonio Barbara Carlos Carmen Catherine Charles Christopher "
    "Claire Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean "
    "Jennifer Jessica John Joseph José Juan Julia Karen Klaus Laura Linda Lisa Luis Manuel Margaret Maria Marie Mark "
    "Mary María Matthew Michael Michel Monika Nancy Nicolas Olivia Patricia Paul Peter Philippe Pierre Richard Robert "
    "Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()
SURNAMES = (
    "Anderson Becker Bernard Brown Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González "
    "Harris Hernandez Hoffmann Jackson Johnson Jones Laurent Lee Lewis Lopez López Martin Martinez Martínez Meyer "
    "Miller Moore Moreau Müller Nguyen Petit Pérez Robinson Rodriguez Rodríguez Schmidt Schneider Schulz Smith "
    "Sánchez Taylor Thompson Wagner Walker Weber White Williams Wilson"
).split()
# Capitalised words that often precede a person's name, and words that indicate a non-person name.
NAME_PREFIXES = "Ask|Call|Contact|Dear|Dr|Frau|Hello|Herr|Hi|Miss|Mme|Mr|Mrs|Ms|Patient|Prof|Señor|Señora|Thanks|The|When"
INSTITUTIONS = "Avenue|Bank|City|College|Company|Foundation|Hospital|Inc|License|Ltd|Road|School|Street|University"
STREET_TYPES = (
    "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|Street|Terrace|Way"
)
# Leading digits of the major card networks, common top-level domains, and countries that use IBANs.
CARD_ISSUERS = "2[2-7]|3[04-9]|4|5[0-8]|6[0-9]"
TOP_LEVEL_DOMAINS = "com|de|edu|es|eu|fr|gov|info|io|net|org|uk"
IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE"

# Base rules, keyed by a prefilter (a character every match must contain) and kind. The lookbehinds and possessive
# quantifiers do not affect matches; they prevent quadratic time and stack overflows on long runs of letters or digits.
BASE_PATTERNS = {
    (
        "@",
        "email",
    ): r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ("[0-9]", "ip"): r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    ("[0-9]", "card"): r"[0-9](?:[\x20-]?[0-9])++",
    ("[0-9]", "phone"): r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NAME_WORD = r"\p{Lu}\p{Ll}{1,24}+"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
EXTENDED_PATTERNS = {
    (
        r"[\[(]",
        "email",
    ): rf"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?:{_OBFUSCATED_DOT}[a-z0-9-]++)++",
    (
        "[0-9]",
        "ip",
    ): r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
    (
        "[0-9]",
        "card",
    ): r"\d(?<![\d.+-]\d)\d{3}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!-?\d)",
    ("[0-9]", "phone"): (
        r"(?=[\d(+])(?<![\d.+-])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
        r"|(?<!\d )0\d{1,4}(?:[ ./-]\d{2,8}+){1,4}+)(?![.-]?\d)"
    ),
    ("[0-9]", "ssn"): r"\d(?<![\d-]\d)\d\d-\d\d-\d{4}(?!-?\d)",
    (
        "[0-9]",
        "iban",
    ): r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?\b",
    (
        "[0-9]",
        "address",
    ): rf"\d(?<![\w.]\d)\d{{0,4}}+ (?:{_NAME_WORD} ){{1,3}}(?:{STREET_TYPES})\b",
    (
        "[0-9]",
        "birthdate",
    ): r"\d(?<![\d./-]\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?![./-]?\d)",
    ("", "name"): (
        rf"(\p{{Lu}}(?<![\p{{L}}\d]\p{{Lu}})\p{{Ll}}{{1,24}}+)(?= \p{{Lu}})(?<!{NAME_PREFIXES})(?! \1(?!\p{{L}}))"
        rf"(?: \p{{Lu}}\.)?(?: {_NAME_WORD}){{1,2}}(?!\p{{L}})"
    ),
}

_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_CONTEXT_CHARACTERS = 40
_CANDIDATES_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string, before: string, after: string, certain: boolean>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


# Validation that each base rule's matches must pass.
BASE_CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    "card": lambda value: F.length(_digits(value)).between(12, 19)
    & _passes_luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _find_matches(
    text: Column, kind: str, pattern: str, validator: Callable[[Column], Column] | None
) -> Column:
    """Return the leftmost non-overlapping matches, with offsets derived from the lengths of the matches and gaps."""

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, operator.add),
            lambda end, index: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
                F.lit(validator is not None).alias("certain"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        matched_spans = let(
            F.split(text, pattern), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, matched_spans).otherwise(
            F.array().cast(_CANDIDATES_SCHEMA)
        )

    spans = let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)
    return F.filter(spans, lambda span: validator(span.value)) if validator else spans


def candidates(text: Column) -> Column:
    """Return the base pattern matches that pass validation, plus all extended pattern matches."""
    by_prefilter: dict[str, list[Column]] = {}
    for (prefilter, kind), pattern in BASE_PATTERNS.items():
        by_prefilter.setdefault(prefilter, []).append(
            _find_matches(text, kind, pattern, BASE_CHECKS[kind])
        )
    for (prefilter, kind), pattern in EXTENDED_PATTERNS.items():
        by_prefilter.setdefault(prefilter, []).append(
            _find_matches(text, kind, pattern, None)
        )
    empty_array = F.array().cast(_CANDIDATES_SCHEMA)
    return F.concat(
        *(
            F.when(text.rlike(prefilter), F.concat(*matches)).otherwise(empty_array)
            for prefilter, matches in by_prefilter.items()
        )
    )


def _dispatch_by_kind(span: Column, conditions: Mapping[str, Column]) -> Column:
    """Evaluate the condition for the span's kind, or return null if none is defined."""
    return F.coalesce(
        *(
            F.when(span.kind == kind, condition)
            for kind, condition in conditions.items()
        )
    )


def _matches_kind_pattern(span: Column, **patterns: str) -> Column:
    return _dispatch_by_kind(
        span, {kind: span.value.rlike(pattern) for kind, pattern in patterns.items()}
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _vote_on_format(span: Column) -> Column:
    has_typical_format = _matches_kind_pattern(
        span,
        email="",
        ip=r"\.|::|(?::.*){7}",
        phone=r"^\+|^\(\d{3}\)|^\d{3}([.-])\d{3}\1\d{4}$",
        ssn="",
        address="",
    )
    has_invalid_format = _matches_kind_pattern(
        span,
        ip=r"^\w{1,2}(?::\w\w)+$",
        card=r"^(\d)(?:\D?\1)++$",
        phone=r"^(?:\D*+\d){0,8}$|^\d\d([./-])\d\d\1\d{4}",
        ssn=r"^(?:000|666|9)|-00-|0000$",
    )
    return _vote(has_typical_format, has_invalid_format)


def _vote_on_checksum(span: Column) -> Column:
    has_valid_checksum = _dispatch_by_kind(
        span,
        {"card": _passes_luhn(_digits(span.value)), "iban": _passes_mod_97(span.value)},
    )
    return _vote(has_valid_checksum, ~has_valid_checksum)


def _vote_on_prefix(span: Column) -> Column:
    has_known_prefix = _matches_kind_pattern(
        span, name=f"^(?:{'|'.join(GIVEN_NAMES)}) "
    )
    return _vote(
        has_known_prefix,
        ~_matches_kind_pattern(
            span, card=f"^(?:{CARD_ISSUERS})", iban=f"^(?:{IBAN_COUNTRIES})"
        ),
    )


def _vote_on_suffix(span: Column) -> Column:
    has_known_suffix = _matches_kind_pattern(
        span,
        name=f" (?:{'|'.join(SURNAMES)})$",
        email=rf"(?i)\b(?:{TOP_LEVEL_DOMAINS})$",
    )
    return _vote(
        has_known_suffix, _matches_kind_pattern(span, name=rf"\b(?:{INSTITUTIONS})\b")
    )


def _vote_on_context(span: Column) -> Column:
    def is_preceded_by(cues: str, max_gap_words: int) -> Column:
        return span.before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,{max_gap_words}}}\P{{L}}*+$"
        )

    has_cue = _dispatch_by_kind(
        span,
        {
            kind: is_preceded_by(cues, 1 if kind == "name" else 3)
            for kind, cues in CUES.items()
        },
    )
    return _vote(has_cue, is_preceded_by(NEGATIVE_CUES, 1))


def _vote_on_token_boundary(span: Column) -> Column:
    is_inside_token = span.before.rlike(r"[\p{L}_$€£#]\z") | span.after.rlike(
        r"^[\p{L}_]"
    )
    return _vote(F.lit(False), is_inside_token)


# Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain), and is paired with its prior accuracy.
LABELERS: dict[str, tuple[Callable[[Column], Column], float]] = {
    "regex_form": (_vote_on_format, 0.85),
    "regex_checksum": (_vote_on_checksum, 0.97),
    "gazetteer_start": (_vote_on_prefix, 0.8),
    "gazetteer_end": (_vote_on_suffix, 0.85),
    "context_cue": (_vote_on_context, 0.9),
    "context_border": (_vote_on_token_boundary, 0.95),
}
