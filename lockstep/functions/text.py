"""String expressions for normalizing and deriving emails, domains and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def match_key(text: Column | str) -> Column:
    """Trim spaces and lowercase to build a join key. Blanks become null so they never match."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def email_domain(email: Column | str) -> Column:
    """Return the normalized domain after the last ``@``, or null if there is none."""
    return F.when(
        F.contains(email, F.lit("@")), match_key(F.substring_index(email, "@", -1))
    )


def phone_key(phone: Column | str) -> Column:
    """Normalize a phone number to ASCII digits. Return null if it is too short or all zeros."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.regexp_substr(digits, F.lit(f"^(?=0*+[1-9]).{{{MIN_PHONE_DIGITS},}}"))


def derive_domain(company_name: Column | str, suffix: Column | str) -> Column:
    """Build ``<name><suffix>.com`` from the lowercased name without spaces, commas or periods."""
    return F.concat(
        F.translate(F.lower(company_name), " ,.", ""), suffix, F.lit(".com")
    )


def derive_email(
    first_name: Column | str,
    last_name: Column | str,
    suffix: Column | str,
    domain: Column | str,
) -> Column:
    """Build ``first.last.suffix@domain`` with lowercased names. Return null if any part is null."""
    dot = F.lit(".")
    return F.concat(
        F.lower(first_name), dot, F.lower(last_name), dot, suffix, F.lit("@"), domain
    )
