"""PII kind definitions: candidate regexes, validators and labeling function patterns.

Patterns use Java regex syntax. They use possessive quantifiers and match only from the start of a run, so
long runs of letters or digits are scanned in linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from varve.llm.rows import let


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost, non-overlapping matches of ``pattern`` that also match ``plausible``.
    ``clue`` is a prefilter: texts that do not match it are skipped. ``is_valid`` is an optional strict
    validator, and valid candidates of a ``base`` kind are always reported. The labeling functions apply
    the remaining patterns to lower-cased text: the typical format (``layout``), gazetteers of prefixes,
    suffixes and ``impersonal`` values, and the context keywords that precede a value (``cues``).
    """

    name: str
    pattern: str
    cues: str
    clue: str = "[0-9]"
    plausible: str = ""
    is_valid: Callable[[Column], Column] | None = None
    base: bool = False
    layout: str | None = None
    known_start: str | None = None
    known_end: str | None = None
    impersonal: str | None = None


def keyword_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated words."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)$"),
    )


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the value must be 1 modulo 97.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


# Gazetteers: common values in English, French, German and Spanish.
GIVEN_NAMES = keyword_pattern(
    """alice ana andreas anna anne antonio barbara carlos carmen catherine charles daniel david elena
    elizabeth emily emma francisco hans isabel james jane javier jean jennifer john jose josé joseph juan
    julia karen klaus laura linda louis lucia lucía luis manuel maria maría marie mark mary michael michel
    monika nathalie nicolas olivia patricia paul peter philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang"""
)
FAMILY_NAMES = keyword_pattern(
    """anderson becker bernard brown davis doe dubois durand fernandez fernández fischer garcia garcía
    gonzalez gonzález hoffmann johnson jones lee leroy lopez lópez martin martinez martínez meyer miller
    moore moreau müller perez pérez petit rodriguez rodríguez sanchez sánchez schmidt schneider schulz smith
    taylor wagner weber williams wilson"""
)
ORGANISATIONS = keyword_pattern(
    """airport avenue bank center church college company corporation foundation group hospital hotel inc
    institute license ltd museum park road school street university"""
)
STREET_TYPES = keyword_pattern(
    "avenue ave boulevard blvd court drive lane place road rd square street st way"
)
TOP_LEVEL_DOMAINS = keyword_pattern(
    "at au be ca ch com de edu es eu fr gov info io it me mx net nl org uk us"
)
ROLE_MAILBOXES = keyword_pattern(
    "abuse admin contact git help info no-reply noreply postmaster sales support webmaster"
)
CARD_ISSUERS = keyword_pattern("34 37 4 51 52 53 54 55 6011 65")
CALLING_CODES = keyword_pattern("1 7 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91")
IBAN_COUNTRIES = keyword_pattern("at be ch de es fr gb ie it lu nl pl pt")

# Context keywords indicating that the following number or name does not refer to a person.
IMPERSONAL_CUES = keyword_pattern(
    "build chapter doi invoice isbn model order release section serial sku ticket version"
)

_MAIL_CUES = keyword_pattern(
    "contact correo courriel e-mail email kontakt mail reach write"
)
_IP_CUES = keyword_pattern("address client ip login user visitor")
_CARD_CUES = keyword_pattern(
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CUES = keyword_pattern(
    "call cell fax handy mobile móvil phone tel telefon teléfono téléphone"
)
_CARD_SUFFIX_PATTERN = r"[0-9]{3}(?:[0-9]{12}|(?: [0-9]{4}){3}(?! [0-9]{4}\b))"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        clue="@",
        is_valid=lambda _: lit(True),
        base=True,
        layout=r"^[a-z]+[._]?[a-z0-9]*+@",
        known_start=GIVEN_NAMES,
        known_end=TOP_LEVEL_DOMAINS,
        impersonal=f"^{ROLE_MAILBOXES}@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _IP_CUES,
        is_valid=_is_ip,
        base=True,
        layout=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _CARD_CUES,
        plausible="^(?:[ -]?[0-9]){13,19}$",
        is_valid=_is_card,
        base=True,
        layout=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        known_start=CARD_ISSUERS,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        clue=r"\+[0-9]",
        plausible="^(?:[^0-9]*+[0-9]){7}",
        is_valid=_is_phone,
        base=True,
        layout=r"^\+[0-9]{1,3}[ -]\(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}$",
        known_start=rf"\+{CALLING_CODES}",
    ),
    # The base patterns greedily consume any number adjacent to a card or phone number, so the match is rejected.
    PiiKind(
        "adjoined_card",
        rf"[0-9](?<![0-9].)(?:(?<=[0-9][ -].){_CARD_SUFFIX_PATTERN}(?![0-9])|{_CARD_SUFFIX_PATTERN}(?=[ -][0-9]))",
        _CARD_CUES,
        is_valid=_is_card,
        layout="^[0-9]{16}$",
        known_start=CARD_ISSUERS,
    ),
    PiiKind(
        "adjoined_phone",
        r"\+[0-9]{1,3} \(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?=[ ().-]++[0-9])",
        _PHONE_CUES,
        clue=r"\+[0-9]",
        is_valid=_is_phone,
        known_start=rf"\+{CALLING_CODES}",
    ),
    PiiKind(
        "local_phone",
        # The first alternative consumes international numbers, which ``plausible`` then filters out.
        r"\+[0-9][ ().0-9-]++|[(0-9](?<![0-9].)[0-9]{1,4}+\)?(?:[ .-][0-9]{2,8}+){1,4}+",
        _PHONE_CUES,
        plausible=r"^(?:[^0-9+]*+[0-9]){9,12}$",
        layout=r"^(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}$",
        known_start=r"(?:\(?0[1-9]|\([2-9][0-9]{2}\)|[2-9][0-9]{2}[.-][2-9])",
        impersonal=r"^\(?0?8(?:00|66|77|88)",
    ),
    PiiKind(
        "spelled_email",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        _MAIL_CUES,
        clue=r"[\[(][Aa][Tt][\])]",
        layout=rf"{_DOT}[a-z]{{2,6}}$",
        known_start=GIVEN_NAMES,
        known_end=TOP_LEVEL_DOMAINS,
        impersonal=f"^{ROLE_MAILBOXES}{_AT}",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        keyword_pattern("security ssn taxpayer"),
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        known_start="[0-7]",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3}+)?",
        keyword_pattern("account bank compte cuenta iban konto"),
        is_valid=_is_iban,
        known_start=IBAN_COUNTRIES,
    ),
    PiiKind(
        "address",
        rf"[1-9](?<![\w.,-].)[0-9]{{0,4}}+(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}+",
        keyword_pattern(
            "address adresse deliver dirección home lives living resides ship"
        ),
        layout=rf"^[0-9]+ \S+ {STREET_TYPES}$",
        known_end=STREET_TYPES,
    ),
    PiiKind(
        "name",
        # Match the last two words in a run of capitalised words, to exclude a preceding greeting.
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?: \p{{Lu}}\.)?+ {_CAPITALISED_WORD_PATTERN}(?! \p{{Lu}}\p{{Ll}})",
        keyword_pattern(
            "dear dr frau herr madame monsieur mr mrs ms name named patient regards señor señora signed"
        ),
        clue="",
        known_start=f"{GIVEN_NAMES} ",
        known_end=FAMILY_NAMES,
        impersonal=f" {ORGANISATIONS}$",
    ),
)
