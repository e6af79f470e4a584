"""Column expressions that generate format-preserving surrogates for entities from a secret key."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from alongside.llm.entities import (
    NUMBER_KINDS,
    iban_remainder,
    luhn_sum,
    strip_separators,
)
from alongside.llm.names import Script

# After this many collisions a format is considered exhausted, and each retry generates a longer surrogate.
ATTEMPTS_IN_FORMAT = 6
DIGITS = "0123456789"


def keyed_digest(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message`, keyed with the SHA-256 of `key`."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def build_given_name_mapping(key: str, scripts: Sequence[Script]) -> dict[str, str]:
    """Map each known given name to the next of the same script and gender, in a cycle ordered by keyed hash."""

    def keyed_hash(name: str) -> bytes:
        return hmac.digest(key.encode(), name.encode(), "sha256")

    mapping = {}
    for names in (
        names for script in scripts for names in (script.female, script.male)
    ):
        cycle = sorted(set(names.split()) - set(mapping), key=keyed_hash)
        if len(cycle) > 1:
            mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping


def generate_surrogate(
    kind: Column,
    identity: Column,
    seed: Column,
    attempt: Column,
    scripts: Sequence[Script],
) -> Column:
    """Generate a surrogate identity of the same kind and format, deterministically from `seed`."""
    extra_length = F.greatest(attempt - ATTEMPTS_IN_FORMAT + 1, F.lit(0))
    padded = F.concat(identity, F.repeat(F.lit("0"), extra_length))
    digits = _randomize_characters(padded, seed, {r"\d": DIGITS})
    return (
        F.when(kind == "name", _generate_name(identity, seed, extra_length, scripts))
        .when(
            kind == "email",
            _generate_email(
                F.concat(F.repeat(F.lit("x"), extra_length), identity), seed, scripts
            ),
        )
        .when(
            kind == "card",
            _fix_card_checksum(_preserve_prefix(identity, digits, F.lit(1))),
        )
        .when(
            kind == "phone",
            _preserve_prefix(
                identity, digits, F.when(identity.rlike("^[17]"), 1).otherwise(2)
            ),
        )
        .when(kind == "iban", _fix_iban_checksum(digits))
        .when(kind == "ssn", digits)
        .when(
            extra_length > 0,
            F.concat(F.lit("2001:db8::"), _generate_hex(F.lit("0000:0000:0000"), seed)),
        )
        .when(kind == "ipv4", _generate_ipv4(identity, seed))
        .otherwise(_generate_hex(identity, seed))
    )


def format_like_mention(
    mention: Column, kind: Column, identity: Column, surrogate: Column
) -> Column:
    """Format the surrogate to match the mention's separators, use of a country code, and letter case."""
    num_chars = F.length(strip_separators(mention))
    trimmed = F.substr(surrogate, F.length(identity) - num_chars + 1)

    def append_character(separator: Column, place: Column) -> Column:
        """Append the next surrogate character to a separator. Any overflow goes after the last separator."""
        return F.concat(
            separator,
            F.substr(
                trimmed,
                place + 1,
                F.when(place < num_chars, 1).otherwise(F.length(trimmed)),
            ),
        )

    formatted = F.array_join(
        F.transform(F.split(mention, "[0-9A-Z]"), append_character), ""
    )
    return (
        F.when(kind.isin(NUMBER_KINDS), formatted)
        .when(
            (mention == F.upper(mention)) & (mention != F.lower(mention)),
            F.upper(surrogate),
        )
        .otherwise(surrogate)
    )


def _pick(alphabet: str, seed: Column, place: Column) -> Column:
    return F.substr(
        F.lit(alphabet), _random_int(len(alphabet), seed, place) + 1, F.lit(1)
    )


def _random_int(bound: int, seed: Column, place: Column) -> Column:
    return F.pmod(F.xxhash64(seed, place), F.lit(bound)).cast("int")


def _randomize_characters(
    text: Column, seed: Column, alphabets: dict[str, str]
) -> Column:
    """Resample each character from the alphabet of its first matching pattern. Unmatched characters are kept."""

    def randomize(character: Column, place: Column) -> Column:
        choices = [
            F.when(character.rlike(pattern), _pick(alphabets[pattern], seed, place))
            for pattern in alphabets
        ]
        return F.coalesce(*choices, character)

    return F.array_join(F.transform(F.split(text, ""), randomize), "")


def _preserve_prefix(original: Column, generated: Column, length: Column) -> Column:
    return F.concat(F.left(original, length), F.substr(generated, length + 1))


def _generate_hex(text: Column, seed: Column) -> Column:
    return _randomize_characters(text, seed, {r"\w": DIGITS + "abcdef"})


def _generate_email(address: Column, seed: Column, scripts: Sequence[Script]) -> Column:
    """Randomize an email address, preserving only its punctuation and top-level domain."""
    letters = {
        rf"\p{{Is{script.name}}}": script.consonants + script.vowels
        for script in scripts
    }
    alphabets = {r"\p{N}": DIGITS, **letters, r"\p{L}": next(iter(letters.values()))}
    tld = F.substring_index(address, ".", -1)
    return F.concat(
        _randomize_characters(
            F.left(address, F.length(address) - F.length(tld)), seed, alphabets
        ),
        tld,
    )


def _fix_card_checksum(digits: Column) -> Column:
    payload = F.regexp_replace(digits, ".$", "")
    return F.concat(
        payload, ((10 - luhn_sum(F.concat(payload, F.lit("0")))) % 10).cast("string")
    )


def _fix_iban_checksum(iban: Column) -> Column:
    check_digits = 98 - iban_remainder(F.overlay(iban, F.lit("00"), 3))
    return F.overlay(iban, F.lpad(check_digits.cast("string"), 2, "0"), 3)


def _generate_ipv4(address: Column, seed: Column) -> Column:
    def randomize_octet(octet: Column, place: Column) -> Column:
        by_length = F.array(
            1 + _random_int(9, seed, place),
            10 + _random_int(90, seed, place),
            100 + _random_int(155, seed, place),
        )
        return F.element_at(by_length, F.length(octet)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _generate_name(
    name: Column, seed: Column, extra_length: Column, scripts: Sequence[Script]
) -> Column:
    """Generate a pronounceable name of similar length with the same suffix and script (default: the first script)."""

    def generate_for_script(script: Script) -> Column:
        def random_letter(place: Column) -> Column:
            consonant = _pick(script.consonants, seed, place)
            vowel = _pick(script.vowels, seed, place)
            return F.when(place % 2 == 1, consonant).otherwise(vowel)

        suffix = F.regexp_extract(
            name, f"(?<=..)(?:{'|'.join(script.endings.split())})$", 0
        )
        positions = F.sequence(
            F.greatest(F.length(name) - F.length(suffix), F.lit(4)) + extra_length,
            F.lit(1),
        )
        return F.initcap(
            F.concat(F.array_join(F.transform(positions, random_letter), ""), suffix)
        )

    default_script, *other_scripts = scripts
    choices = [
        F.when(name.rlike(rf"^\p{{Is{script.name}}}"), generate_for_script(script))
        for script in other_scripts
    ]
    return F.coalesce(*choices, generate_for_script(default_script))
