"""Pattern recognizers for candidate PII spans, and the labeling functions that vote on them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.arrays import bind_once, prefix_scan
from riskloom.llm.expressions import find_all_matches

_CONTEXT_CHARS = 40

# Gazetteers and context keywords, each a whitespace-separated list of regex alternatives.
_GIVEN_NAMES = """Ahmed Alice Ana Andrea Anna Antonio Barbara Bob Carlos Carmen Charles Daniel David
    Elizabeth Emily Emma Fatima Hans James Jane Jean Jennifer John José Joseph Juan Julia Laura
    Linda Luis Maria María Marie Mary Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard
    Robert Sarah Sophie Susan Thomas Wei William"""
_SURNAMES = """Brown Chen Davis Doe Dubois Dupont Fernández Fischer Garcia García Johnson Jones Khan
    Kim López Martin Martínez Miller Müller Nguyen Patel Rodríguez Schmidt Schneider Singh Smith
    Taylor Wang Williams Wilson"""
_SALUTATIONS = "Dear Dr Frau Hello Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
_NON_NAME_WORDS = """Avenue City Commons Company Foundation General Inc Kingdom Licence License New
    Public Reserved Road Software States Street The United University"""
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way"
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo"
_ROLE_MAILBOXES = "admin info no-reply noreply sales support webmaster"
_KEY_PREFIXES = "AIza AKIA ASIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-"
_PUBLIC_NUMBER_KEYWORDS = (
    "build checksum commit invoice isbn md5 order serial sha1 sha256 sku version"
)


@dataclass(frozen=True)
class PatternRecognizer:
    """A regex that matches candidate spans of one PII type, plus its labeling function settings.

    ``hint`` is a prefilter: a substring the text must contain, or any digit if None. ``is_valid``
    validates a value's format or checksum. Valid matches of a ``base`` recognizer are always PII,
    regardless of the votes. ``listed`` and ``public`` are gazetteer patterns that give positive and
    negative evidence respectively, and ``cues`` are context keywords that typically precede a value.
    """

    kind: str
    pattern: str
    cues: str
    hint: str | None = None
    is_valid: Callable[[Column], Column] | None = None
    listed: str | None = None
    public: str | None = None
    base: bool = False


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def validate_digits(digits: Column) -> Column:
        terms = F.transform(find_all_matches(F.reverse(digits), "."), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(14, 19) & (checksum % 10 == 0)

    return bind_once(_extract_digits(value), validate_digits)


def _is_iban(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(
        find_all_matches(rotated, r"\w"), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return remainder == 1


def _is_ip_address(value: Column) -> Column:
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
    return value.rlike(rf"\A{octet}(?:\.{octet}){{3}}\z")


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


_EMAIL_CONFIG = {
    "kind": "email",
    "cues": "contact correo courriel e-mail email mail write",
    "listed": rf"(?i)\b{_regex_alternation(_MAIL_PROVIDERS)}\b",
    "public": rf"(?i)\A{_regex_alternation(_ROLE_MAILBOXES)}\b",
}
_CARD_CONFIG = {
    "kind": "card",
    "cues": "amex card carte karte mastercard payment tarjeta visa",
    "is_valid": _is_card_number,
    "listed": r"\A(?:2[2-7]|3[04-8]|4|5[1-5]|6011|62|65)",
}
_PHONE_CONFIG = {
    "kind": "phone",
    "cues": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "public": r"\A(?:\+1\W*)?\(?8(?:00|33|44|55|66|77|88)\b",
}

# Quantifiers are possessive and matches are anchored to the start of a run, so a long run of
# letters or digits causes neither quadratic backtracking nor a stack overflow.
RECOGNIZERS = (
    PatternRecognizer(
        **_EMAIL_CONFIG,
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        is_valid=lambda value: F.lit(True),
        base=True,
    ),
    PatternRecognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip login server",
        is_valid=_is_ip_address,
        public=r"\A(?:0|127|255)\.",
        base=True,
    ),
    PatternRecognizer(**_CARD_CONFIG, pattern=r"[0-9](?:[ -]?[0-9])++", base=True),
    PatternRecognizer(
        **_PHONE_CONFIG,
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        hint="+",
        is_valid=lambda value: F.length(_extract_digits(value)).between(10, 15),
        base=True,
    ),
    # Catches card numbers adjacent to other numbers, which the base pattern matches as one overlong run.
    PatternRecognizer(
        **_CARD_CONFIG, pattern=r"\b(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"
    ),
    PatternRecognizer(
        **_PHONE_CONFIG,
        pattern=r"(?<![0-9+])(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        is_valid=_regex_validator(r"\A(?:\([0-9]+\)|[2-9][0-9]{2}([.-])[0-9]{3}\1|0)"),
    ),
    PatternRecognizer(
        **_EMAIL_CONFIG,
        pattern=r"(?<![\w.+-])[\w.+-]++ ?\[at\] ?[\w-]++(?:(?:\.| ?\[dot\] ?)[\w-]++)++",
        hint="[at]",
        is_valid=_regex_validator(r"[A-Za-z]{2}\z"),
    ),
    PatternRecognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="security social ssn taxpayer",
        is_valid=_regex_validator(r"\A(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PatternRecognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account bank compte cuenta iban konto",
        is_valid=_is_iban,
    ),
    PatternRecognizer(
        kind="secret",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cues="api_key apikey bearer key passwd password secret token",
        listed=rf"\A{_regex_alternation(_KEY_PREFIXES)}",
    ),
    PatternRecognizer(
        kind="birth_date",
        pattern=r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="birth birthday born dob geboren nacida nacido naissance",
    ),
    PatternRecognizer(
        kind="address",
        pattern=rf"\b[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_regex_alternation(_STREET_TYPES)}\b",
        cues="address home live lives resides ship",
        is_valid=_regex_validator(r"\A[1-9]"),
    ),
    PatternRecognizer(
        kind="name",
        pattern=r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})"
        rf"(?<!{_regex_alternation(_SALUTATIONS)})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        cues=f"{_SALUTATIONS} name named patient signed",
        hint=" ",
        listed=rf"\A{_regex_alternation(_GIVEN_NAMES)} | {_regex_alternation(_SURNAMES)}\z",
        public=rf"\b{_regex_alternation(_NON_NAME_WORDS)}\b",
    ),
)

Test = Callable[[PatternRecognizer, Column], Column | None]


def _preceded_by_keyword(span: Column, keywords: str) -> Column:
    """Check whether a keyword precedes the span, with at most two short words in between."""
    return span.before.rlike(
        rf"(?iU)\b{_regex_alternation(keywords)}(?: \w{{1,2}}| number){{0,2}}\W{{1,6}}\z"
    )


# A labeling function inspects a span's ``value`` and its ``before`` and ``after`` context. It votes
# when its predicate is true, and abstains when it is false or the recognizer lacks the needed setting.
POSITIVE_LABELERS: dict[str, Test] = {
    "regex_valid": lambda rec, span: rec.is_valid and rec.is_valid(span.value),
    "gazetteer_listed": lambda rec, span: rec.listed and span.value.rlike(rec.listed),
    "context_cue": lambda rec, span: _preceded_by_keyword(span, rec.cues),
}
NEGATIVE_LABELERS: dict[str, Test] = {
    "regex_invalid": lambda rec, span: rec.is_valid and ~rec.is_valid(span.value),
    "regex_filler": lambda rec, span: span.value.rlike(
        r"(?U)\A\W*+(\d|\w++)(?:\W*+\1)++\z"
    ),
    "gazetteer_public": lambda rec, span: rec.public and span.value.rlike(rec.public),
    "context_public": lambda rec, span: _preceded_by_keyword(
        span, _PUBLIC_NUMBER_KEYWORDS
    ),
    "context_glued": lambda rec, span: span.before.rlike(r"[\w/]\z")
    | span.after.rlike(r"\A[\w/]"),
}
# Features used only by the final classifier.
SPAN_FEATURES: dict[str, Test] = {
    "assigned": lambda rec, span: span.before.rlike(r"""[:=] ?["']?\z"""),
    "quoted": lambda rec, span: span.before.rlike(r"""["'<]\z"""),
    "opens_sentence": lambda rec, span: span.before.rlike(r"(?:\A|\n|[.!?] )\z"),
    "short": lambda rec, span: F.length(span.value) < 8,
}
EVIDENCE_FUNCTIONS = {**POSITIVE_LABELERS, **NEGATIVE_LABELERS, **SPAN_FEATURES}


def find_candidate_spans(text: Column) -> Column:
    """Return all recognizer matches as ``finder``, ``start``, ``end`` and an ``evidence`` bitmask."""

    def run_recognizers(bound_text: Column, has_digit: Column) -> Column:
        span_arrays = [
            F.when(
                (
                    has_digit
                    if recognizer.hint is None
                    else bound_text.contains(recognizer.hint)
                ),
                _find_recognizer_spans(index, recognizer, bound_text),
            )
            for index, recognizer in enumerate(RECOGNIZERS)
        ]
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    return bind_once(
        text,
        lambda t: bind_once(
            t.rlike("[0-9]"), lambda has_digit: run_recognizers(t, has_digit)
        ),
    )


def _find_recognizer_spans(
    recognizer_index: int, recognizer: PatternRecognizer, text: Column
) -> Column:
    """Return one recognizer's spans. Offsets are cumulative sums of alternating gap and match lengths."""

    def compute_evidence_bits(span: Column) -> Column:
        flags = enumerate(
            predicate(recognizer, span) for predicate in EVIDENCE_FUNCTIONS.values()
        )
        return sum(
            flag.cast("int") * (1 << bit) for bit, flag in flags if flag is not None
        )

    def build_span(matches: Column, gaps: Column, end: Column, index: Column) -> Column:
        span = F.struct(
            F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
            matches[index].alias("value"),
            F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )
        return F.struct(
            F.lit(recognizer_index).alias("finder"),
            (end - F.length(matches[index])).alias("start"),
            end.alias("end"),
            bind_once(span, compute_evidence_bits).alias("evidence"),
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        end_offsets = prefix_scan(lengths, lambda acc, length: acc + length)
        return F.transform(
            end_offsets, lambda end, i: build_span(matches, gaps, end, i)
        )

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0,
            bind_once(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    return bind_once(find_all_matches(text, recognizer.pattern), build_spans_if_matched)
