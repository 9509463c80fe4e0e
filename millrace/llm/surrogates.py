"""Column expressions that generate format-preserving surrogates for PII entities."""

from __future__ import annotations

import hmac

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    split,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from millrace.llm.entities import GIVEN_NAMES, SURNAME_ENDINGS

# After this many collisions a format is treated as saturated, and the surrogate gains a character.
_ATTEMPTS_PER_FORMAT = 6
_SYMBOL = r"[\p{L}\p{N}]"


def _char_range(first: str, last: str, step: int = 1) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1, step)))


# Replacement alphabet for each character class. The first matching class applies.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiou]": "aeiou",
    "[a-z]": "bcdfghjklmnprstvwz",
    "[à-æè-ïò-öø-ü]": "áäéèíóöúü",
    r"\p{IsLatin}": "çčłñřšž",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"\p{IsArabic}": _char_range("ب", "غ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsDevanagari}": _char_range("क", "ह"),
    r"\p{IsThai}": _char_range("ก", "ฮ"),
    r"\p{IsHiragana}": _char_range("あ", "ん"),
    r"\p{IsKatakana}": _char_range("ア", "ン"),
    r"\p{IsHangul}": _char_range("가", "히", 28),
    r"\p{IsHan}": _char_range("一", "龥", 80),
    r"\p{L}": _char_range("a", "z"),
}


def normalise_entity(entity_type: Column, value: Column) -> Column:
    """Normalise a mention to digits only for cards, phones and SSNs, otherwise to lower case."""
    digits = regexp_replace(value, r"\D", "")
    return when(entity_type.isin("card", "phone", "ssn"), digits).otherwise(
        lower(value)
    )


def keyed_seed(entity_type: Column, entity: Column, key: str, attempt: int) -> Column:
    """Derive a surrogate's random seed, which can't be computed without the secret key."""
    derived_key = hmac.new(key.encode(), str(attempt).encode(), "sha256").hexdigest()
    return sha2(concat_ws(":", lit(derived_key), entity_type, entity), 384)


def generate_surrogate(
    entity_type: Column, entity: Column, seed: Column, key: str, attempt: int
) -> Column:
    """Generate a surrogate of the same type, script and format. Given names keep their gender."""
    extra_chars = attempt // _ATTEMPTS_PER_FORMAT
    template = concat(repeat(left(entity, lit(1)), extra_chars), entity)
    is_hex = entity_type.isin("ipv6", "secret") & entity.rlike("^[0-9a-f:-]+$")
    suffix = regexp_extract(entity, f"..({'|'.join(SURNAME_ENDINGS)})$", 1)

    def apply_type_rules(randomised: Column) -> Column:
        stem = left(randomised, length(randomised) - length(suffix))
        card_payload = concat(
            left(entity, lit(1)), right(randomised, length(randomised) - 2)
        )
        return (
            when(entity_type == "surname", concat(stem, suffix))
            .when(
                entity_type == "card", concat(card_payload, _luhn_digit(card_payload))
            )
            .otherwise(randomised)
        )

    return (
        when(entity_type == "given_name", _surrogate_given_name(entity, key))
        .when(
            entity_type == "ipv4",
            _surrogate_ipv4(entity, seed, any_width=extra_chars > 0),
        )
        .otherwise(
            transform(
                array(_randomise_chars(template, seed, is_hex)), apply_type_rules
            )[0]
        )
    )


def apply_original_format(
    entity_type: Column, value: Column, surrogate: Column
) -> Column:
    """Apply the original value's case and separators to the surrogate's letters and digits.

    IPv4 surrogates are returned as is, because octet widths can change once a format is saturated.
    """

    def match_case(original: Column, replacement: Column) -> Column:
        return when(original != lower(original), upper(replacement)).otherwise(
            replacement
        )

    original_chars, surrogate_chars = (
        regexp_extract_all(text, lit(_SYMBOL), 0) for text in (value, surrogate)
    )
    formatted = interleave(
        split(value, _SYMBOL), zip_with(original_chars, surrogate_chars, match_case)
    )
    return when(entity_type == "ipv4", surrogate).otherwise(formatted)


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating elements of two string arrays into one string."""
    return array_join(
        zip_with(separators, values, lambda sep, value: concat_ws("", sep, value)), ""
    )


def _randomise_chars(template: Column, seed: Column, is_hex: Column) -> Column:
    def randomise_char(character: Column, position: Column) -> Column:
        def sample_from(alphabet: str) -> Column:
            index = pmod(xxhash64(seed, position), len(alphabet)).cast("int")
            return substring(lit(alphabet), index + 1, 1)

        replacement = when(~character.rlike(_SYMBOL), character)
        replacement = replacement.when(
            character.between("a", "f") & is_hex, sample_from("abcdef")
        )
        for char_class, alphabet in _ALPHABETS.items():
            replacement = replacement.when(
                character.rlike(char_class), sample_from(alphabet)
            )
        return replacement

    return array_join(transform(split(template, ""), randomise_char), "")


def _surrogate_given_name(entity: Column, key: str) -> Column:
    """Map a name to the next in a keyed ordering of its list, avoiding self-maps and collisions."""
    name_pairs = []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        name_pairs += zip(permuted, permuted[1:] + permuted[:1])
    originals, surrogates = (
        split(lower(lit(" ".join(values))), " ") for values in zip(*name_pairs)
    )
    return map_from_arrays(originals, surrogates)[entity]


def _surrogate_ipv4(entity: Column, seed: Column, any_width: bool) -> Column:
    def randomise_octet(octet: Column, position: Column) -> Column:
        bounds = lit([1, 10, 100, 256])
        width = length(octet)
        low, high = (
            (lit(0), lit(256)) if any_width else (bounds[width - 1], bounds[width])
        )
        return (low + pmod(xxhash64(seed, position), high - low)).cast("string")

    return array_join(transform(split(entity, r"\."), randomise_octet), ".")


def _luhn_digit(payload: Column) -> Column:
    def checksum_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(payload), ""), checksum_term)
    return pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), 10).cast("string")
