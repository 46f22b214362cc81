"""Text expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column


def strip_ascii(text: ColumnOrName) -> Column:
    """The text without leading and trailing ASCII white space. ``trim`` removes spaces only."""
    return F.btrim(column(text), F.lit(string.whitespace))


def strip_unicode(text: ColumnOrName) -> Column:
    """The text without leading and trailing white space of any script."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def lower_ascii(text: ColumnOrName) -> Column:
    """The text with A to Z in lower case and every other character as it is."""
    text = column(text)
    is_ascii = F.octet_length(text) == F.length(text)
    by_character = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(by_character)


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Whether a regular expression covers the whole text. Unlike ``$``, this allows no final line break."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def parse_strict(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """The text as a typed value if it has exactly the given form. A bare cast would accept much more."""
    return F.when(is_full_match(text, pattern), column(text).try_cast(data_type))


def parse_iso_date(text: ColumnOrName) -> Column:
    """A real date written as yyyy-MM-dd; null for anything else."""
    return parse_strict(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def path_safe_name(text: ColumnOrName) -> Column:
    """A file name that resembles the text, kept distinct by a digest of all of it."""
    readable = F.regexp_replace(F.lower(text), "[^a-z0-9]+", "-").substr(1, 60)
    return F.btrim(
        F.concat_ws("-", F.btrim(readable, F.lit("-")), F.sha2(text, 224)), F.lit("-")
    )
