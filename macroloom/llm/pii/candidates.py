"""Candidate span generation and feature extraction for PII detection.

Every pattern matches only from the start of a character run and uses possessive or bounded
quantifiers, so no input can cause quadratic backtracking or a stack overflow.
"""

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    flatten,
    forall,
    get,
    length,
    lit,
    regexp_count,
    reverse,
    split,
    struct,
    substring,
    transform,
    when,
)

from macroloom.functions.core import select_by_code, bind_once
from macroloom.llm.columns import find_all, prefix_scan, array_sum

# Size of the context window on each side of a candidate, in code points.
_CONTEXT_CHARS = 40


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` that generates candidate spans of one ``kind``.

    ``trigger`` is a cheap prefilter that matches every text containing a candidate. ``usual``
    matches the typical format, ``cues`` matches keywords that tend to precede this kind of PII, and
    ``hints`` matches weaker keywords that precede non-PII just as often. These three are only used
    as model features.
    """

    kind: str
    trigger: str
    pattern: str
    usual: str = ""
    cues: str = ""
    hints: str = ""


_NUMERIC_TRIGGER = "[0-9:=]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}+"
_STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Way|Court|Square"
_STREET_SUFFIX = r"stra(?:ß|ss)e|str\.|weg|platz|gasse|allee"
_STREET_PREFIX = "[Rr]ue|avenue|boulevard|chemin|Calle|Avenida|Plaza|Paseo"
_CAPITALIZED = r"\p{Lu}\p{Ll}++"
_STREET_NAME = (
    rf"(?:{_STREET_PREFIX})(?: (?:de[ls]?|du|la)\b){{0,2}}+(?: {_CAPITALIZED}){{1,3}}+"
)
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Madame|Monsieur|Señora?"
_NAME_PART = rf"(?:O'|Ma?c)?{_CAPITALIZED}(?:-{_CAPITALIZED})?+"
_PASSWORD_KEYWORDS = "password|passphrase|passwd|pwd|passwort|mot de passe|contraseña"

CERTAIN_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", _NUMERIC_TRIGGER, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
    ),
    CandidateGenerator("card", _NUMERIC_TRIGGER, r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", _NUMERIC_TRIGGER, r"\+[0-9][ ().0-9-]+[0-9]"),
)
LIKELY_GENERATORS = (
    CandidateGenerator(
        "local_phone",
        _NUMERIC_TRIGGER,
        r"[(\d](?<![\w(].)(?:[ ()./-]{0,2}+\d){6,14}+",
        r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}|0\d{2,4} \d{3,4} \d{4}",
        "phone|telephone|tel|mobile|cell|fax|call|telefon|téléphone|teléfono",
    ),
    CandidateGenerator(
        "payment_card",
        _NUMERIC_TRIGGER,
        r"\d(?<!\w.)\d{3}(?:[ -]?\d{4,6}){2}[ -]?\d{1,4}(?!\w)",
        r"(?:4\d|5[1-5]|3[0478]|6[05]).*",
        "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    ),
    CandidateGenerator(
        "bank_account",
        _NUMERIC_TRIGGER,
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?\d{1,3})?+|\d(?<!\w.)\d{7,11}+(?!\w)",
        r"(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)\d\d.{11,}",
        "iban|account|acct|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "national_id",
        _NUMERIC_TRIGGER,
        r"[A-Z\d](?<!\w.)\d{2}[ -]?\d{2}[ -]?\d{3,4}+(?!\w)",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-\d{4}",
        "ssn|social security|passport|tax id|national id|id card",
    ),
    CandidateGenerator(
        "birth_date",
        _NUMERIC_TRIGGER,
        rf"\d(?<!\w.)(?:\d{{0,3}}+[./-]\d\d?[./-]\d{{1,4}}+|\d? {_MONTH} \d{{4}})"
        rf"|{_MONTH} \d\d?, \d{{4}}",
        cues="born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    CandidateGenerator(
        "street_address",
        _NUMERIC_TRIGGER,
        rf"\d(?<![\w.,].)\d{{0,4}}+(?:(?: {_CAPITALIZED}){{2,4}}+|,? {_STREET_NAME})"
        rf"|(?=\p{{Lu}})(?<!\p{{L}})(?:{_STREET_NAME},?|{_CAPITALIZED}\.?+(?<={_STREET_SUFFIX}))"
        r" \d{1,3}+[a-z]?+(?!\w)",
        rf".* (?:{_STREET})|.*(?:{_STREET_SUFFIX}|{_STREET_PREFIX}) .*",
        "address|lives? at|ship to|resides? at|adresse|dirección",
    ),
    CandidateGenerator(
        "device_address",
        _NUMERIC_TRIGGER,
        r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)",
        r"(?:\w\w:){5}\w\w|(?:\w+:){7}\w+|\w{4}(?::\w+)*::.*",
        "ip|ipv6|mac|client|host",
    ),
    CandidateGenerator(
        "secret",
        _NUMERIC_TRIGGER,
        r"""(?<![\w-])(?:(?<=[=:] ?["']?)(?!//)[^\s"',;=:]{6,}+"""
        r"|(?=[\w-]{8})[A-Za-z_-]*+\d[\w-]*+(?:[!#$%&*]++[\w-]++){0,8}+)",
        r"(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[pousr]_|sk[_-]|xox[abp]-|AIza).{16,}",
        f"{_PASSWORD_KEYWORDS}|api[_ -]?key|bearer",
        "secret|token|key",
    ),
    CandidateGenerator("login", "@", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", ".*"),
    CandidateGenerator(
        "spelled_email",
        r"[\[(]at|dot\b",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++){1,4}+",
        r".*(?:[\[(]at[\])].*|dot[\])]? ?(?:com|org|net|edu|gov|io|de|fr|es|uk))",
        "e-?mail|mail|contact|write",
    ),
    CandidateGenerator(
        "person_name",
        "",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}|Dear|Contact|Ask)\b)({_NAME_PART})"
        rf"(?: \p{{Lu}}\.)?+(?: (?!\1\b|(?:{_TITLES})\b){_NAME_PART}){{1,2}}+",
        cues=f"{_TITLES}|name(?= is|:)|signed|patient|regards|sincerely",
        hints="contact|ask|ask for|dear|attn|author|written by",
    ),
    CandidateGenerator(
        "surname",
        "",
        rf"(?=\p{{Lu}})(?<=\b(?:{_TITLES})\.? ){_NAME_PART}",
        cues=_TITLES,
    ),
)

CERTAIN_KINDS = tuple(generator.kind for generator in CERTAIN_GENERATORS)
KINDS = tuple(generator.kind for generator in CERTAIN_GENERATORS + LIKELY_GENERATORS)

# Keywords before and units after a number or code that indicate it is not personal data.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|issn|doi|serial|part|sku|model|tracking|ticket|version|build|commit"
    "|checksum|hash|sha256|md5|ref|timestamp|total"
)
_UNITS = "%|€|usd|eur|dollars|euros|units|bytes|km|kg|people|views"


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators for a non-null text.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, its ``value``, and the
    context ``before`` and ``after`` it, which is bounded by the same generator's adjacent matches.
    """

    def split_text(generator: CandidateGenerator) -> Column:
        parts = struct(
            lit(generator.kind).alias("kind"),
            find_all(text, generator.pattern).alias("matches"),
            split(text, generator.pattern).alias("gaps"),
        )
        return when(text.rlike(generator.pattern), parts)

    by_trigger = groupby(
        sorted(CERTAIN_GENERATORS + LIKELY_GENERATORS, key=_get_trigger), _get_trigger
    )
    splits = [
        when(text.rlike(trigger), array(*map(split_text, group)))
        for trigger, group in by_trigger
    ]
    return flatten(
        transform(
            _drop_nulls(flatten(_drop_nulls(array(*splits)))), _compute_match_offsets
        )
    )


def _get_trigger(generator: CandidateGenerator) -> str:
    return generator.trigger


def _drop_nulls(entries: Column) -> Column:
    return F.filter(entries, lambda entry: entry.isNotNull())


def _compute_match_offsets(cut: Column) -> Column:
    """Build spans from the matches, with offsets from a prefix sum of gap and match lengths."""

    def build_span(end: Column, index: Column) -> Column:
        preceding_text = concat_ws("", get(cut.matches, index - 1), cut.gaps[index])
        return struct(
            cut.kind.alias("kind"),
            (end - length(cut.matches[index])).alias("start"),
            end.alias("end"),
            cut.matches[index].alias("value"),
            substring(preceding_text, -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            substring(cut.gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
        )

    segment_lengths = transform(
        cut.matches, lambda value, index: length(cut.gaps[index]) + length(value)
    )
    return transform(prefix_scan(segment_lengths, lambda acc, x: acc + x), build_span)


def is_certain(candidate: Column) -> Column:
    """Return whether a ``CERTAIN_KINDS`` candidate passes validation, or null for other kinds."""
    value = candidate.value
    num_digits = regexp_count(value, lit(r"\d"))
    octet_pattern = r"^0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d?)$"
    checks = {
        "email": lit(True),
        "ip": forall(split(value, r"\."), lambda part: part.rlike(octet_pattern)),
        "card": num_digits.between(16, 19) & passes_luhn(value),
        "phone": num_digits.between(8, 15),
    }
    return select_by_code(candidate.kind, checks)


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in a string pass the Luhn checksum used for card numbers."""

    def luhn_term(character: Column, index_from_right: Column) -> Column:
        digit = character.cast("int")
        return when(index_from_right % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    return array_sum(transform(reverse(find_all(value, r"\d")), luhn_term)) % 10 == 0


def extract_features(candidate: Column) -> Column:
    """Return the feature vector describing a candidate's kind, format and context."""
    kind = candidate.kind
    value = candidate.value
    before = candidate.before
    after = candidate.after

    def preceded_by(keywords: str, max_gap_words: int = 2) -> Column:
        # Allow a few short words, such as "number is", between the keyword and the candidate.
        gap = rf"(?:\W++\w{{1,6}}+){{0,{max_gap_words}}}\W*+\z"
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords}){gap}")

    checks_by_flag = {
        "usual": {
            g.kind: value.rlike(rf"^(?:{g.usual})\z")
            for g in LIKELY_GENERATORS
            if g.usual
        },
        "announced": {g.kind: preceded_by(g.cues) for g in LIKELY_GENERATORS if g.cues},
        "hinted": {
            g.kind: preceded_by(f"(?:{g.hints})(?: is)?", 0)
            for g in LIKELY_GENERATORS
            if g.hints
        },
    }
    flags_struct = struct(
        *(
            coalesce(select_by_code(kind, checks), lit(False)).alias(n)
            for n, checks in checks_by_flag.items()
        )
    )
    is_word = value.rlike(r"^\W*+\p{L}\p{Ll}*+\W*+\z")

    def build_feature_vector(flags: Column) -> Column:
        features = [
            flags.usual,
            flags.announced,
            flags.usual | flags.announced | (flags.hinted & ~is_word),
            flags.hinted,
            is_word,
            preceded_by(_NON_PII_KEYWORDS),
            after.rlike(rf"(?i)^ ?(?:{_UNITS})(?![\w%])") | before.rlike(r"[$€£]\z"),
            before.rlike(r"\w[./-]\z") | after.rlike(r"^[./-]?\w"),
            (kind == "payment_card") & passes_luhn(value),
            length(value),
            regexp_count(value, lit(r"[^\p{L}\d]")),
            *(kind == generator.kind for generator in LIKELY_GENERATORS),
        ]
        return array(*(feature.cast("double") for feature in features))

    return bind_once(flags_struct, build_feature_vector)
