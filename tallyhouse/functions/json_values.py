"""Strictly typed accessors for untrusted JSON, built on Spark's variant type.

``from_json`` and plain variant casts coerce ``"7"`` to 7 and 7 to ``"7"``. Validation needs to distinguish them,
so the strict ``as_*`` accessors return null unless the value has the expected JSON type.
"""

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column, holds
from tallyhouse.session import settings

# Spark's parser limits strings to this many characters and variants to 128 MiB. Input up to this size is within both.
MAX_SAFE_JSON_BYTES = 20_000_000


def allowing_repeated_keys(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job so duplicate JSON keys resolve to the last value instead of being rejected as malformed.

    The session config is set only during the call, so the job must materialize its parsed data before returning.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
            return job(spark, *args, **kwargs)

    return wrapper


def parse(text: ColumnOrName) -> Column:
    """Parse a string into a variant; null unless it contains exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in a
    two-element array with its own hash appended as a sentinel. The sentinel is parsed as the second element
    only if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), column(text), F.lit(',"'), sentinel, F.lit('"]'))
    )

    def unwrap_value(parsed: Column) -> Column:
        is_fully_parsed = F.try_variant_get(parsed, "$[1]", "string") == sentinel
        return F.when(is_fully_parsed, F.try_variant_get(parsed, "$[0]", "variant"))

    return F.transform(F.array(wrapped), unwrap_value)[0]


def is_too_large(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check whether ``parse`` returned null for input over ``MAX_SAFE_JSON_BYTES``, which may still be valid JSON."""
    return column(parsed).isNull() & holds(F.octet_length(text) > MAX_SAFE_JSON_BYTES)


def member(value: ColumnOrName, name: str) -> Column:
    """Extract a field from a JSON object; null if the field is missing or the value is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def is_object(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON object."""
    return column(value).try_cast("map<string,variant>").isNotNull()


def as_array(value: ColumnOrName) -> Column:
    """Cast a JSON array to an array of variants."""
    return column(value).try_cast("array<variant>")


def as_string(value: ColumnOrName) -> Column:
    """Extract the value of a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def as_number(value: ColumnOrName) -> Column:
    """Cast a JSON number to a double."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, column(value).try_cast("double"))


def as_integer(value: ColumnOrName) -> Column:
    """Cast a JSON number with no fractional part to a bigint."""
    return F.when(as_number(value) % 1 == 0, column(value).try_cast("bigint"))


def as_string_list(value: ColumnOrName) -> Column:
    """Cast a JSON array to ``array<string>`` if it is empty or contains only strings."""
    all_strings = F.forall(
        as_array(value), lambda element: as_string(element).isNotNull()
    )
    return F.when(all_strings, column(value).try_cast("array<string>"))


def as_text(value: ColumnOrName) -> Column:
    """Return strings unquoted and other values serialized as JSON; null for a JSON null."""
    return column(value).try_cast("string")


def as_text_array(value: ColumnOrName) -> Column:
    """Coerce a value to a string array. Non-arrays become one element; missing or null values give an empty array."""
    elements = F.transform(
        as_array(value), lambda element: F.coalesce(as_text(element), F.lit("null"))
    )
    return F.coalesce(elements, F.array_compact(F.array(as_text(value))))


def parse_text_list(text: ColumnOrName) -> Column:
    """Parse a serialized JSON array into ``array<string>``; empty for any other input."""
    return F.coalesce(parse(text).try_cast("array<string>"), F.array())
