"""The patterns that propose spans of personal data, and the labelers that vote on them.

A candidate is a struct with a ``kind``, its ``value``, the text ``before`` and ``after`` it, and
``is_valid``, the outcome of its pattern's check if there is one. A labeler votes 1 for personal data,
-1 against, or null to abstain. The patterns are written so that no text makes them slow or recurse.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "account", "name", "address", "birth_date")

# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    alice amanda andrea andreas andrew anna anthony antonio barbara bob brian camille carlos carmen
    charles christopher claire daniel david elizabeth emily emma francisco george hans helen isabel james
    jane javier jean jennifer jessica john jose josé joseph juan julia karen kevin klaus laura linda lisa
    lucia luis manuel margaret maria maría marie mary matthew michael michel miguel monika nancy nathalie
    nicolas olivia patricia paul peter philippe pierre richard robert sabine sandra sarah sophie stefan
    steven susan thomas ursula william wolfgang
""".split()
FAMILY_NAMES = """
    anderson becker bernard brown clark davis doe dubois dupont durand fernandez fernández fischer garcia
    garcía gonzalez gonzález harris hernandez hoffmann jackson johnson jones laurent lefebvre lewis lopez
    lópez martin martinez martínez meyer miller moore moreau müller perez pérez robinson rodriguez
    rodríguez sanchez sánchez schmidt schneider schulz smith taylor thompson wagner walker weber williams
    wilson
""".split()
STREET_WORDS = "avenue ave boulevard blvd court drive lane place road rd square street terrace way".split()
# Words indicating that a capitalised phrase names an organisation, place or work, not a person.
NON_PERSON_WORDS = """
    agency airport association bank church city college commons company corporation council county
    department foundation general group hospital hotel inc institute licence license limited ltd museum
    national prize public saint school society states united university version
""".split()
MAIL_HOSTS = "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo".split()

# Capitalised words that often precede a name but are not part of it.
_NAME_PREFIXES = "Ask|Call|Contact|Dear|Dr|Email|Frau|From|Hello|Herr|Hi|Madame|Monsieur|Mrs?|Ms|Patient|Prof|The"
_CAPITALISED = r"\p{Lu}\p{Ll}++"


class PatternRecognizer(NamedTuple):
    """A regex that extracts PII candidates. If ``is_base``, matches that pass ``check`` are always reported."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    is_base: bool = False


class Labeler(NamedTuple):
    """A labeling function (``vote``) and its prior accuracy (``expected``)."""

    vote: Callable[[Column], Column]
    expected: float


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_bank_account(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum, mapping the letters A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_SPELLED_EMAIL = r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
_IP_ADDRESS = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_NUMBER = r"[0-9](?:[ -]?[0-9]){11,}+"
_INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_LOCAL_PHONE = (
    r"(?=[0-9(])(?<![\w+(])(?<![0-9)][ .-])"
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?!\w|[ .-][0-9])"
)
_NATIONAL_ID = r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
_BANK_ACCOUNT = (
    r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
)
_NAME = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{_NAME_PREFIXES}) ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}"
_ADDRESS = rf"(?=[0-9])(?<![\w.,-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}"
_DATE = r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)"

# Recognizers grouped by a cheap prefilter. Text that fails it cannot match any pattern in the group.
RECOGNIZERS: Sequence[
    tuple[Callable[[Column], Column], Sequence[PatternRecognizer]]
] = (
    (F.isnotnull, [PatternRecognizer("name", _NAME)]),
    (
        lambda text: text.contains("@"),
        [PatternRecognizer("email", _EMAIL, F.isnotnull, is_base=True)],
    ),
    (
        lambda text: text.contains("[at") | text.contains("(at"),
        [PatternRecognizer("email", _SPELLED_EMAIL)],
    ),
    (
        lambda text: text.rlike("[0-9]"),
        [
            PatternRecognizer("ip", _IP_ADDRESS, _is_ip_address, is_base=True),
            PatternRecognizer("card", _CARD_NUMBER, _is_card_number, is_base=True),
            PatternRecognizer(
                "phone", _INTERNATIONAL_PHONE, _is_phone_number, is_base=True
            ),
            PatternRecognizer("phone", _LOCAL_PHONE),
            PatternRecognizer(
                "national_id",
                _NATIONAL_ID,
                lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
            ),
            PatternRecognizer("account", _BANK_ACCOUNT, _is_bank_account),
            PatternRecognizer("address", _ADDRESS),
            PatternRecognizer("birth_date", _DATE),
        ],
    ),
)

_COMMON_FORMATS = {
    "email": r"[.\]) ][A-Za-z]{2,6}$",
    "ip": r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
    "card": r"^[3-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}$",
    "phone": r"^\+[1-9][0-9]{0,2}[ .-]|^\([2-9][0-9]{2}\)|^[2-9][0-9]{2}([.-])[0-9]{3}\1",
}
_PLACEHOLDER = r"^(\p{L}++) \1(?: |$)|^\D*+(\d)(?:\D*+\2)++$|^127\.|^123.?45.?6.?789|^(?i:no-?reply)"
_CUES_BEFORE = {
    "email": r"(?i)\b(?:e-?mail|contact|write to|reach)\b",
    "ip": r"(?i)\b(?:ip|host|client|logged in from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:call|phone|tel|telephone|telefon|mobile|cell|fax)\b",
    "national_id": r"(?i)\b(?:ssn|social security|national id|tax id)\b",
    "account": r"(?i)\b(?:iban|account|konto|compte|cuenta)\b",
    "name": r"(?i)\b(?:(?:mr|mrs|ms|dr|prof)\.?|herr|frau|madame|monsieur|dear|patient|name is|name:) $",
    "address": r"(?i)\b(?:lives? at|resides at|address|ship to|adresse)\b",
    "birth_date": r"(?i)\b(?:born|birth|birthday|dob|geboren)\b",
}
_CUES_AFTER = {
    "name": r"^,? (?:said|says|wrote|was born|lives|aged|\(born)\b",
    "address": r"^,? (?:Apt|Suite|Unit)\b|^, [\p{L} ]++, [A-Z]{2} [0-9]{5}",
}
_NON_PII_CUE = r"(?i)\b(?:build|invoice|isbn|order|part|release|serial|sku|version)(?: no| number)?\W*$"


def _make_pattern_voter(
    field: str, patterns: Mapping[str, str]
) -> Callable[[Column], Column]:
    """Build a labeling function that votes 1 if a candidate's ``field`` matches the pattern for its kind."""

    def label(candidate: Column) -> Column:
        matches = (
            (candidate["kind"] == kind) & candidate[field].rlike(regex)
            for kind, regex in patterns.items()
        )
        return F.coalesce(*(F.when(is_match, 1) for is_match in matches))

    return label


def _make_gazetteer_voter(
    kinds: Sequence[str], gazetteer: Sequence[str], vote: int = 1
) -> Callable[[Column], Column]:
    """Build a labeling function that votes on candidates of ``kinds`` containing a ``gazetteer`` word."""

    def label(candidate: Column) -> Column:
        words = F.regexp_extract_all(F.lower(candidate["value"]), F.lit(r"\p{L}+"), 0)
        return F.when(
            candidate["kind"].isin(*kinds)
            & F.exists(words, lambda word: word.isin(*gazetteer)),
            vote,
        )

    return label


LABELERS = {
    "regex_check": Labeler(
        lambda candidate: 2 * candidate["is_valid"].cast("int") - 1, 0.95
    ),
    "regex_usual_layout": Labeler(_make_pattern_voter("value", _COMMON_FORMATS), 0.9),
    "regex_placeholder": Labeler(
        lambda candidate: F.when(candidate["value"].rlike(_PLACEHOLDER), -1), 0.9
    ),
    "gazetteer_given_name": Labeler(
        _make_gazetteer_voter(["name", "email"], GIVEN_NAMES), 0.8
    ),
    "gazetteer_family_name": Labeler(
        _make_gazetteer_voter(["name", "email"], FAMILY_NAMES), 0.75
    ),
    "gazetteer_mail_host": Labeler(_make_gazetteer_voter(["email"], MAIL_HOSTS), 0.9),
    "gazetteer_street": Labeler(_make_gazetteer_voter(["address"], STREET_WORDS), 0.9),
    "gazetteer_impersonal": Labeler(
        _make_gazetteer_voter(["name"], NON_PERSON_WORDS + STREET_WORDS, -1), 0.9
    ),
    "context_before": Labeler(_make_pattern_voter("before", _CUES_BEFORE), 0.9),
    "context_after": Labeler(_make_pattern_voter("after", _CUES_AFTER), 0.8),
    "context_impersonal": Labeler(
        lambda candidate: F.when(candidate["before"].rlike(_NON_PII_CUE), -1), 0.9
    ),
}
