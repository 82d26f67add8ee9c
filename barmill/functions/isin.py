"""International securities identification numbers (ISO 6166)."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_isin_format(text: Column) -> Column:
    """Check for two uppercase letters, nine uppercase letters or digits, and a final digit."""
    return text.rlike(r"^[A-Z]{2}[A-Z0-9]{9}[0-9]\z")


def is_valid_isin(text: Column) -> Column:
    """Check the ISIN format and Luhn checksum, with A to Z mapped to 10 to 35."""
    digits = F.array_join(
        F.transform(F.split(text, ""), lambda char: F.conv(char, 36, 10)), ""
    )

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled_digit_sum = F.translate(digit, "0123456789", "0246813579")
        return (
            F.when(index % 2 == 1, doubled_digit_sum).otherwise(digit).try_cast("int")
        )

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight)
    checksum = F.aggregate(
        weighted_digits, F.lit(0), lambda total, value: total + value
    )
    return F.when(has_isin_format(text), checksum % 10 == 0).otherwise(False)


def tidy_isin(text: Column) -> Column:
    """Trim surrounding spaces and convert ASCII letters to uppercase."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)
