"""Pattern-based PII detection: email and IP addresses, card and phone numbers, and secrets."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyhouse.llm.columns import let
from tallyhouse.llm.spans import find_match_spans


class Entity(NamedTuple):
    """A regex pattern and the validator that its matches must pass."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _has_valid_octets(address: Column) -> Column:
    octets = split(address, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = F.ascii(substr(digits, -position, lit(1))) - ord("0")
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return acc + when(position % 2 == 0, doubled).otherwise(digit)

    checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
    return length(digits).between(14, 19) & (checksum % 10 == 0)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
ENTITIES = {
    "email": Entity(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": Entity(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets),
    "card": Entity(
        r"[0-9](?:[ -]?[0-9])++", lambda card: let(_extract_digits(card), _passes_luhn)
    ),
    "phone": Entity(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: length(_extract_digits(phone)).between(10, 15),
    ),
}

# Published formats of common access keys and web tokens.
SECRET_KEY_PATTERNS = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    r"AIza[\w-]{35}",
    r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    r"gh[oprsu]_[A-Za-z0-9]{36,}+",
    r"[rs]k_live_[A-Za-z0-9]{24,}+",
    r"xox[abpr]-[A-Za-z0-9-]{20,}+",
)


def is_secret(value: Column, preceding_text: Column) -> Column:
    """Check whether a value matches a key format or is a long hex string in a quoted assignment."""
    is_hex_assignment = value.rlike(r"^\p{XDigit}{32,}+\z") & preceding_text.rlike(
        r"""= ?["']\z"""
    )
    return is_hex_assignment | value.rlike(rf"^(?:{'|'.join(SECRET_KEY_PATTERNS)})\z")


def find_entity_spans(text: Column) -> Column:
    """Return the ``start``, ``end`` and ``kind`` of each valid match, grouped by kind.

    Each kind is matched independently. A match that fails validation is not retried as a shorter one.
    """

    def find_spans_for_kind(kind: str, entity: Entity) -> Column:
        valid_spans = F.filter(
            find_match_spans(text, entity.pattern),
            lambda span: entity.is_valid(span["value"]),
        )
        return transform(
            valid_spans,
            lambda span: struct(span["start"], span["end"], lit(kind).alias("kind")),
        )

    return concat(
        *(find_spans_for_kind(kind, entity) for kind, entity in ENTITIES.items())
    )


def is_entity(value: Column) -> Column:
    """Check whether the entire value is a valid entity of any kind."""
    checks = (
        value.rlike(rf"^{pattern}\z") & is_valid(value)
        for pattern, is_valid in ENTITIES.values()
    )
    return greatest(*checks)
