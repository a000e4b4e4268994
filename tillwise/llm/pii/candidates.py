"""Regex-based generation of PII candidate spans, and the features used to classify them.

The patterns use possessive quantifiers and only match from the start of a run of their characters. They find the
same matches as the backtracking forms, but in linear time and without recursion on long runs of digits or letters.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.expressions import bind, count_characters, matches, prefix_scan
from tillwise.operators.frames import alias_columns

CONTEXT_CHARS = 32

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv4|ipv6|host|client|address|adresse|dirección",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|whatsapp|telefon|handy|téléphone|tél|teléfono|móvil",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "national_id": "ssn|social security|passport|tax id|ausweis|passeport|pasaporte|dni",
    "birth_date": "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacid[oa]|nacimiento",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|passwort|mot de passe|contraseña",
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)
# Negative signals: keywords that precede a non-PII number or code, and units that follow an amount.
NON_PII_KEYWORDS = (
    "order|invoice|ticket|tracking|serial|isbn|sku|part|item|ref|version|release|build|section|commit|sha|md5"
    "|checksum|hash|total|price|pages|published|updated"
)
UNIT_SUFFIX_PATTERN = (
    r"^ ?(?:[%€$£]|(?:bytes|eur|gbp|items|kg|km|ms|people|units|usd)\b)"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]++", "")


def passes_luhn(value: Column) -> Column:
    """Return whether ``value`` has 12 to 19 digits and a valid Luhn checksum."""

    def is_valid(digits: Column) -> Column:
        weighted_digits = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        checksum = F.aggregate(
            weighted_digits,
            F.lit(0),
            lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n),
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(value), is_valid)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


class CandidateGenerator(NamedTuple):
    """A ``pattern`` whose matches are candidates. Those satisfying ``certain`` are redacted regardless of score."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: F.lit(False)


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){11,}+", passes_luhn),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(](?:at|AT)[\])] ?| (?:@|at|AT) )"
        r"[\w-]++(?:(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)"
    ),
    CandidateGenerator("phone", r"(?:\([0-9]{2,5}+\) ?)?[0-9](?:[ ./-]?[0-9]){6,}+"),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "national_id", r"\b[A-Z]?[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{3,4}[A-Z]?\b"
    ),
    CandidateGenerator(
        "birth_date", r"\b[0-9]{1,4}+[./-][0-9]{1,2}+[./-][0-9]{2,4}+\b"
    ),
    CandidateGenerator("secret", r"""(?<=[:=] ?["']?)[^\s"',;:=]{6,}+"""),
    CandidateGenerator(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|[A-Z]{20})[\w-]{20,}+"
    ),
)
# No generator can match unless this does, so plain prose is scanned once rather than once per generator.
PREFILTER_PATTERN = r"[0-9@=:\[(]|[A-Z]{20}| (?:at|AT) [\w-]++(?: dot | DOT |\.\w)"


def _find_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return the generator's matches with their offsets, computed as a cumulative sum of gap and match lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                *alias_columns(
                    start=end - F.length(values[i]),
                    end=end,
                    kind=F.lit(generator.kind),
                    certain=generator.certain(values[i]),
                    value=values[i],
                    before=F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))),
                    after=F.lower(F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))),
                )
            )

        return F.transform(
            prefix_scan(
                F.transform(values, lambda v, i: F.length(gaps[i]) + F.length(v)), add
            ),
            build_span,
        )

    def build_spans_if_matched(values: Column) -> Column:
        spans = bind(
            F.split(text, generator.pattern), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, spans)

    return bind(matches(text, generator.pattern), build_spans_if_matched)


def _extract_features(span: Column) -> Column:
    """Return an array of small integer features describing a candidate's format and context."""
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def distance_to_keyword(keywords: str) -> Column:
        last_keyword_pattern = rf"(?s)^.*(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"
        return F.when(
            before.rlike(last_keyword_pattern),
            F.length(F.regexp_replace(before, last_keyword_pattern, "")),
        ).otherwise(CONTEXT_CHARS)

    format_features = [
        F.length(value),
        *(
            count_characters(value, char_class)
            for char_class in ("0-9", "a-z", "A-Z", " ", ".", r"\-", ":/", r"(\[")
        ),
        passes_luhn(value),
        value.rlike(r"^[+(0]"),
        value.rlike(r"^(?:\(?[0-9]{3}\)?[ .-])[0-9]{3}[ .-][0-9]{4}$"),
        value.rlike(r"(?i)\bdot\b"),
        value.rlike(r"^(?:AKIA|ASIA|AIza|gh[opsu]_|[ps]k[_-]|xox[abp]-)"),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(span["kind"] == kind, distance_to_keyword(keywords))
                for kind, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        distance_to_keyword(NON_PII_KEYWORDS),
        before.rlike(r"[\p{L}\p{N}#/.+-]\z"),
        after.rlike(r"^(?:[\p{L}\p{N}@]|[./-][0-9])"),
        after.rlike(UNIT_SUFFIX_PATTERN),
    ]
    return F.array(
        *(
            feature.cast("int")
            for feature in [
                *(span["kind"] == kind for kind in PII_KINDS),
                *format_features,
                *context_features,
            ]
        )
    )


def candidates(text: Column) -> Column:
    """Return all candidate spans in ``text`` as ``start``, ``end``, ``kind``, ``certain`` and ``features``.

    Spans may overlap. Offsets are zero-based code point positions, and ``end`` is exclusive.
    """
    spans_by_generator = F.when(
        text.rlike(PREFILTER_PATTERN),
        F.array(
            *(_find_candidates(text, generator) for generator in CANDIDATE_GENERATORS)
        ),
    )
    return F.transform(
        F.flatten(
            F.filter(
                spans_by_generator.otherwise(F.array()), lambda spans: spans.isNotNull()
            )
        ),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind", "certain")),
            _extract_features(span).alias("features"),
        ),
    )
