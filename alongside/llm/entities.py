"""Column expressions to extract, classify and normalize PII mentions in text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from alongside.llm.names import TITLES, Script

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_NORTH_AMERICAN_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1[ .-]?\d{3} ?\d{3} ?\d{4}"

# Earlier patterns take precedence. All quantifiers are bounded, so matching takes linear time.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}.-]{1,200}\.\p{L}{2,24}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"[2-6]\d{12,18}|\d{16}|[3-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": rf"{_NORTH_AMERICAN_PHONE}|\+[2-9](?:\)?[ .-]?\(?\d){{7,14}}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "ipv6": rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}})",
}
# Entity types whose separators are ignored when comparing mentions.
NUMBER_KINDS = ["card", "ssn", "phone", "iban"]
# Every pattern requires one of these characters, and checking for them is much faster than the full regex.
_PREFILTER_PATTERN = r"[0-9@:]"
_NAME_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
# Chinese and Japanese do not separate words with spaces, so a number may be adjacent to a letter.
_STRUCTURED_ENTITY_PATTERN = rf"(?<![\p{{LC}}\p{{N}}])(?!\p{{Lo}})(?:{'|'.join(PATTERNS.values())})(?![\p{{LC}}\p{{N}}])"


def extract_name_words(text: Column, scripts: Sequence[Script]) -> Column:
    """Extract the distinct words of person names: those after a title, or a known given name plus further words."""
    given_names = "|".join(
        re.escape(name)
        for script in scripts
        for name in f"{script.female} {script.male}".split()
    )
    title = rf"(?:{'|'.join(TITLES)})\.? "
    prefilter = r"(?=\p{Lu}\p{Ll}{1,30}+\.? \p{Lu})"
    prefix = f"(?:(?:{title}){{1,3}}+|(?=(?:{given_names}) {_NAME_WORD}))"
    pattern = f"{prefilter}{_WORD_START}{prefix}({_NAME_WORD}(?: {_NAME_WORD}){{0,2}}){_WORD_END}"
    names = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.array_except(
        F.flatten(F.transform(names, lambda name: F.split(name, "[ -]"))), F.lit(TITLES)
    )


def mention_pattern(names: Column) -> Column:
    """Build a per-row regex matching structured entities and each word in `names`, as written or in uppercase."""
    words = F.array_join(names, "|")
    case_variants = F.concat_ws("|", words, F.upper(words))
    combined_pattern = F.concat(
        F.lit(f"{_STRUCTURED_ENTITY_PATTERN}|{_WORD_START}(?:"),
        case_variants,
        F.lit(f"){_WORD_END}"),
    )
    return F.when(F.size(names) > 0, combined_pattern).otherwise(
        _STRUCTURED_ENTITY_PATTERN
    )


def extract_mentions(text: Column, names: Column) -> Column:
    """Return the matches of `mention_pattern` in order, or null if the prefilter rules out any match."""
    return F.when(
        text.rlike(_PREFILTER_PATTERN) | (F.size(names) > 0),
        F.regexp_extract_all(text, mention_pattern(names), 0),
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity type (a key of `PATTERNS`, or 'name'), or null for a number with an invalid checksum.

    A 16-digit number counts as a card regardless of its checksum, since a mistyped number still leaks the real one.
    """
    number = strip_separators(mention)
    checks = {
        "card": (F.length(number) == 16) | (luhn_sum(number) == 0),
        "iban": iban_remainder(number) == 1,
    }
    entity_type = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        entity_type = F.when(
            mention.rlike(f"^(?:{pattern})$"),
            F.when(checks.get(name, F.lit(True)), name),
        ).otherwise(entity_type)
    return entity_type


def normalize_mention(mention: Column, entity_type: Column) -> Column:
    """Return the canonical form of a mention, so that variants of the same entity compare equal."""
    return (
        F.when(
            mention.rlike(f"^(?:{_NORTH_AMERICAN_PHONE})$"),
            F.concat(F.lit("1"), F.right(strip_separators(mention), F.lit(10))),
        )
        .when(entity_type.isin(NUMBER_KINDS), strip_separators(mention))
        .when(entity_type == "name", F.initcap(F.upper(mention)))
        .otherwise(F.lower(mention))
    )


def strip_separators(mention: Column) -> Column:
    """Remove separators from a number, keeping only digits and uppercase letters."""
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: (acc + x) % 10,
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(
        F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), ""),
        F.lit(0),
        update_remainder,
    )
