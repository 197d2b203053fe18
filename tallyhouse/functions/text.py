"""String cleaning, concatenation and labelling helpers."""

from collections.abc import Mapping
from functools import cache
from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    concat_ws,
    get,
    lit,
    locate,
    lower,
    ltrim,
    nullif,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

# All Unicode whitespace characters; the highest is U+3000. Plain ``trim`` removes only spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Placeholder that the source systems use for unknown values.
NOT_AVAILABLE = "n/a"

# The Combining Diacritical Marks block. All characters composed with these marks are below U+3000.
COMBINING_MARKS = range(0x300, 0x370)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_known(text: Column) -> Column:
    """Return whether a value is neither null nor the ``n/a`` placeholder."""
    return text.isNotNull() & (text != NOT_AVAILABLE)


def full_name(
    first: Column | str, last: Column | str, nulls_as_empty: bool = True
) -> Column:
    """Concatenate two names with a space; nulls propagate unless ``nulls_as_empty`` is set."""
    parts = (first, lit(" "), last)
    return concat_ws("", *parts) if nulls_as_empty else concat(*parts)


def name_key(name: Column | str, ignore_accents: bool = False) -> Column:
    """Normalize a name into a match key by lowercasing it and optionally removing accents.

    Both precomposed and combining accents are removed, and ``ø`` maps to ``o``. Other characters
    are preserved. Unlike a collation, the key is a plain string that can be stored, displayed and
    searched with LIKE.
    """
    return (
        translate(lower(name), *_build_accent_table())
        if ignore_accents
        else lower(name)
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map accented characters to their base forms.

    Combining marks come last because they have no replacement.
    """
    translations = {**dict.fromkeys(COMBINING_MARKS), ord("ø"): "o"}
    lowercase_chars = (char for char in map(chr, range(0x3000)) if char == char.lower())
    decomposed = {char: normalize("NFD", char) for char in lowercase_chars}
    base_forms = {
        char: nfd_form.translate(translations) for char, nfd_form in decomposed.items()
    }
    accented_chars = [
        char for char in base_forms if base_forms[char] != decomposed[char]
    ]
    accented_chars.sort(key=lambda char: not base_forms[char])
    return "".join(accented_chars), "".join(map(base_forms.get, accented_chars))


def locate_ignore_case(substring: str, text: Column) -> Column:
    """Return the 1-based position of the first case-insensitive match, or 0 if not found.

    Only characters in ``substring`` are case-folded, since lowercasing can change a string's length.
    """
    substring = substring.lower()
    chars = "".join(char for char in sorted(set(substring)) if len(char.upper()) == 1)
    return locate(substring, translate(text, chars.upper(), chars))


def list_items(text: Column) -> Column:
    """Split a comma-separated list into trimmed, non-empty items, preserving order."""
    return array_remove(transform(split(text, ","), strip), "")


def address_city(address: Column) -> Column:
    """Extract a city label, e.g. ``Town  (QA)`` from ``1 High St, Town, QA 00123``.

    Returns null if there are fewer than three comma-separated fields. The label includes the state
    because the same city name can occur in several states.
    """
    fields = split(address, ",")
    state = substring_index(ltrim(get(fields, 2)), " ", 1)
    return concat(trim(get(fields, 1)), lit("  ("), state, lit(")"))


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default``. Null conditions never match."""
    label = lit(default).cast("string")
    for name, condition in reversed(list(rules.items())):
        label = when(condition, name).otherwise(label)
    return label
