"""PII candidate patterns, gazetteers and the labeling functions that vote on candidate spans.

All patterns use Java regex syntax. They use possessive quantifiers and match only from the start
of a run, which avoids stack overflows and quadratic time on long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice Ana Andreas Anna Antonio Carlos Carmen Claire Daniel David Elizabeth Emma Hans Isabel "
    "James Jane Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura Linda Lucas Maria "
    "María Marie Mary Michael Monika Nicolas Paul Peter Pierre Robert Sarah Sophie Stefan Susan "
    "Thomas Ursula William"
)
SURNAMES = (
    "Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González Johnson "
    "Jones López Martin Martínez Meyer Miller Moreau Müller Petit Rodríguez Schmidt Schneider "
    "Smith Taylor Wagner Weber Williams Wilson"
)

# Capitalised words that indicate a place, organisation or title rather than a person.
NON_PERSON_WORDS = (
    "Act Airport Avenue Bank City College Company Foundation General Hospital Inc Institute "
    "License Ltd Museum National Park Prize Public Road Station Street University Version"
)

# Consumer email providers, and the documented prefixes of widely used access keys.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"

# Context keywords that precede each kind of PII, and keywords that precede non-PII values.
PII_CUES = {
    "email": "contact correo courriel e-mail email mail mailto",
    "ip": "address client host ip login server",
    "card": "amex card carte karte mastercard tarjeta visa",
    "phone": "call fax mobile phone tel telefon teléfono téléphone",
    "number": "account born call card dob fax iban mobile passport phone ssn tel telefon",
    "secret": "apikey bearer key passwd password pwd secret token",
    "name": "dear dr frau herr madame mme monsieur mr mrs ms name señor señora signed",
}
NON_PII_CUES = "build checksum commit doi invoice isbn order revision sha sku version"


class SpanKind(NamedTuple):
    """A type of candidate span. If `certain` is set, every well-formed match is treated as PII."""

    name: str
    pattern: str
    well_formed: Callable[[Column], Column]
    certain: bool = False
    needs: str = ""


class Labeler(NamedTuple):
    """A labeling function that emits `vote` if any predicate in `clues` matches, else abstains."""

    name: str
    vote: int
    presumed_accuracy: float
    clues: Sequence[Callable[[Column], Column]]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^(?>{octet}\.){{3}}{octet}$")


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_digits(value)).between(16, 19) & (luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _is_personal_number(value: Column) -> Column:
    """Match social security numbers, national phone numbers and card-style digit groups."""
    patterns = (
        r"\d{3}-\d\d-\d{4}",
        r"(\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}",
        r"(\d{4}[ -]){3}\d{4}",
    )
    return value.rlike(f"^({'|'.join(patterns)})$")


def _is_key(value: Column) -> Column:
    """Match AWS access key IDs, IBANs and long mixed-case tokens."""
    patterns = (
        r"A[KS]IA\w{16}",
        r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
        r"(?=.*[a-z])(?=.*[A-Z]).{24,}",
    )
    return value.rlike(f"^({'|'.join(patterns)})$")


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_NUMBER = r"[(\d](?:\d{11,}+|(?:[ ()./-]{0,2}+(?!\d{12})\d){6,}+)"
_ASSIGNED_VALUE = r"""(?<==[ "']{0,2})[\w+/.-]{6,}+"""
_SECRET = (
    r"(?<![\w-])(?=[\w-]{12})(?=A[KS]IA|[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++"
)
_NAME = r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++)++"

KINDS = (
    SpanKind("email", _EMAIL, lambda _: F.lit(True), certain=True, needs="@"),
    SpanKind("ip", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", _is_ip, certain=True),
    SpanKind("card", r"\d(?:[ -]?\d)++", _is_card, certain=True),
    SpanKind("phone", r"\+\d[ ().\d-]+\d", _is_phone, certain=True, needs="+"),
    SpanKind("number", _NUMBER, _is_personal_number),
    SpanKind("secret", _SECRET, _is_key),
    SpanKind("secret", _ASSIGNED_VALUE, lambda _: F.lit(False), needs="="),
    SpanKind("name", _NAME, lambda _: F.lit(False)),
)


def span_shape(span: Column) -> Column:
    """Return a span's word shape, masking names per word and other kinds per letter or digit."""
    value = F.left(span["value"], F.lit(64))
    word_shape = F.regexp_replace(value, r"\p{L}+", "a")
    char_shape = F.regexp_replace(value, r"[^\W_]", "x")
    return F.when(span["kind"] == "name", word_shape).otherwise(char_shape)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _make_value_clue(kind: str, pattern: str) -> Callable[[Column], Column]:
    return lambda span: (span["kind"] == kind) & span["value"].rlike(pattern)


def _cue_pattern(words: str) -> str:
    """Build a regex for a trailing keyword, optionally followed by a short word and punctuation."""
    gap = r"(?:\W+(?:is|at|no|number))?[^\p{L}\d\n,;]{0,12}"
    return rf"(?iu)(?<!\p{{L}}){_any_of(words)}{gap}\z"


def _make_context_clue(kind: str) -> Callable[[Column], Column]:
    pattern = _cue_pattern(PII_CUES[kind])
    return lambda span: (span["kind"] == kind) & span["before"].rlike(pattern)


def _make_name_clue(words: str) -> Callable[[Column], Column]:
    return _make_value_clue("name", f"(?:^| ){_any_of(words)}(?: |$)")


def _fails_checksum(span: Column) -> Column:
    return _make_value_clue("number", r"^\d{16,19}$")(span) & ~_is_card(span["value"])


def _is_number_after_letter(span: Column) -> Column:
    return (span["kind"] == "number") & span["before"].rlike(r"\p{L}\z")


_NON_PII_NUMBER = r"^(\d+\.\d+|\d{4}-\d\d-\d\d|\d{1,3}([ .]\d{3})+|\(?\d{4} ?- ?\d{4})$"

LABELERS = (
    Labeler("regex_well_formed", 1, 0.9, [lambda span: span["well_formed"]]),
    Labeler(
        "regex_plain_figure", -1, 0.7, [_make_value_clue("number", _NON_PII_NUMBER)]
    ),
    Labeler("regex_failed_checksum", -1, 0.7, [_fails_checksum]),
    Labeler("context_inside_word", -1, 0.9, [_is_number_after_letter]),
    Labeler("gazetteer_given_name", 1, 0.8, [_make_name_clue(GIVEN_NAMES)]),
    Labeler("gazetteer_surname", 1, 0.8, [_make_name_clue(SURNAMES)]),
    Labeler("gazetteer_impersonal", -1, 0.9, [_make_name_clue(NON_PERSON_WORDS)]),
    Labeler(
        "gazetteer_issuer",
        1,
        0.85,
        [
            _make_value_clue("email", rf"@{_any_of(MAIL_PROVIDERS)}\d*\."),
            _make_value_clue("secret", f"^{_any_of(KEY_PREFIXES)}"),
        ],
    ),
    Labeler(
        "context_personal", 1, 0.85, [_make_context_clue(kind) for kind in PII_CUES]
    ),
    Labeler(
        "context_impersonal",
        -1,
        0.95,
        [lambda span: span["before"].rlike(_cue_pattern(NON_PII_CUES))],
    ),
)
