"""Built-in masking replacements that preserve some useful information about the original value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postveil.functions.masking import Replacement
from postveil.functions.pseudonyms import keyed_pseudonym
from postveil.functions.strings import ascii_lower, digits_of


def last_four_digits(number: Column) -> Column:
    """Mask a number as ``****`` followed by its last four digits."""
    return F.concat(F.lit("****"), F.right(digits_of(number), F.lit(4)))


def crossed_out_digits(number: Column) -> Column:
    """Replace every digit with ``X``, preserving the number's format."""
    return F.regexp_replace(number, "[0-9]", "X")


def mail_domain(address: Column) -> Column:
    """Mask an email address as ``***@`` followed by its lowercased domain."""
    return F.concat(F.lit("***@"), ascii_lower(F.substring_index(address, "@", -1)))


def handle_of(mention: Column) -> Column:
    """Strip the leading ``@`` from a mention."""
    return F.substr(mention, F.lit(2))


def hashed_handle(key: str) -> Replacement:
    """Return a replacement that pseudonymizes a mention's handle, so users remain distinguishable."""
    return lambda mention: keyed_pseudonym(handle_of(mention), key)
