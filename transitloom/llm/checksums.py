"""Checksum and range validators that filter out false-positive account numbers and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    when,
)


def _extract_characters(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the value has between `min_digits` and `max_digits` digits, inclusive."""
    return length(regexp_replace(value, "[^0-9]+", "")).between(min_digits, max_digits)


def passes_luhn(value: Column) -> Column:
    """Validate a payment card's Luhn checksum: after doubling every second digit from the right,
    the resulting digits must sum to a multiple of 10."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(_extract_characters(value, "[0-9]")), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum: after moving the first four characters to the end and mapping
    A-Z to 10-35, the number modulo 97 must equal 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(_extract_characters(rotated, "[0-9A-Z]"), lit(0), update_remainder)
        == 1
    )


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    return has_digit_count(value, 13, 19) & passes_luhn(value)


def is_ip_address(value: Column) -> Column:
    """Check that every dot-separated octet is an integer no greater than 255."""
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_social_security_number(value: Column) -> Column:
    """Check that an `AAA-GG-SSSS` number has a valid area, group and serial number."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")
