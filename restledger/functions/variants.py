"""VARIANT helpers for reading schemaless vendor JSON.

``try_variant_get(v, path, 'variant')`` is SQL null only when the key is
absent, and a JSON null when the key is present with a null value, so key
presence and null values stay distinguishable, as the payload precedence
requires. Type tests use ``schema_of_variant`` on leaf values only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def field(v: Column, key: str) -> Column:
    """The value under ``key`` of an object as VARIANT; null when absent
    (or when ``v`` is not an object)."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def present(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_number(v: Column) -> Column:
    """True for a JSON number (booleans and numeric strings are not numbers)."""
    return F.coalesce(F.schema_of_variant(v).rlike(NUMBER_TYPES), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def first_present(v: Column, keys: list[str]) -> tuple[Column, Column]:
    """(name, value) of the first key of ``keys`` present in object ``v``."""
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("variant")
    for key in reversed(keys):
        name = F.when(present(v, key), F.lit(key)).otherwise(name)
        value = F.when(present(v, key), field(v, key)).otherwise(value)
    return name, value
