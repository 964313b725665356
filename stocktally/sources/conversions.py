"""Conversions of source columns that are stored in another type than declared.

A source that keeps dates as text or money as floating-point numbers is loaded through
conversions declared per column:

    {"allocation_date": DateText("yyyy-MM-dd"), "amount": Rounded()}

A row with a value that does not convert is set aside whole in a quarantine table, never
altered. A column whose type differs from the declared one and that has no conversion
stops the load.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktally.schema import OPTIONAL_COLUMNS, TABLE_SCHEMAS
from stocktally.session import materialize
from stocktally.sources.ledger import SchemaMismatch, conform, widens

REJECTED = "rejected"


@dataclass(frozen=True)
class DateText:
    """A date written as text in ``pattern``; spaces around it are ignored."""

    pattern: str = "yyyy-MM-dd"
    source_types = (T.StringType, T.CharType, T.VarcharType)

    def convert(self, column: Column, target: T.DataType) -> Column:
        text = F.btrim(column)
        parsed = F.try_to_timestamp(text, F.lit(self.pattern))
        # Formatted back, a date must give the same text: no shortened or overflowing parts.
        return F.when(F.date_format(parsed, self.pattern) == text, parsed.cast("date")).cast(target)


@dataclass(frozen=True)
class Rounded:
    """A number rounded half away from zero to the places of the declared type."""

    source_types = (T.FloatType, T.DoubleType, T.DecimalType)

    def convert(self, column: Column, target: T.DataType) -> Column:
        return column.try_cast(target)


@dataclass(frozen=True)
class NumberText:
    """A number written as text; spaces around it are ignored, and it must fit the declared type unchanged."""

    source_types = (T.StringType, T.CharType, T.VarcharType)

    def convert(self, column: Column, target: T.DataType) -> Column:
        exact = F.btrim(column).try_cast("decimal(38,10)")
        converted = exact.try_cast(target)
        return F.when(converted == exact, converted)


Conversion = DateText | Rounded | NumberText
KINDS = {"date": DateText, "rounded": Rounded, "number": NumberText}


def parse_conversion(text: str) -> Conversion:
    """A conversion from its written form: ``date:yyyy-MM-dd``, ``rounded`` or ``number``."""
    kind, _, pattern = text.partition(":")
    if kind not in KINDS or (pattern and kind != "date"):
        raise ValueError(f"unknown conversion {text!r}; known are date:<pattern>, rounded and number")
    return DateText(pattern) if pattern else KINDS[kind]()


def check_columns(df: DataFrame, table: str, conversions: Mapping[str, Conversion]) -> None:
    """Raise unless every column has the declared type, a narrower whole number, or a conversion that takes its type."""
    declared = {field.name: field.dataType for field in TABLE_SCHEMAS[table].fields}
    unknown = set(conversions) - set(declared)
    if unknown:
        raise SchemaMismatch(f"{table} has no column {', '.join(sorted(unknown))} to convert")
    stored = {field.name.lower(): field.dataType for field in df.schema.fields}
    for name, target in declared.items():
        source = stored.get(name.lower())
        if source is None:
            if name not in OPTIONAL_COLUMNS.get(table, ()):
                raise SchemaMismatch(f"{table}: column {name} is missing")
        elif name in conversions:
            if not isinstance(source, conversions[name].source_types):
                raise SchemaMismatch(f"{table}.{name}: {conversions[name]} does not take {source.simpleString()}")
        elif source != target and not widens(source, target):
            raise SchemaMismatch(f"{table}.{name}: stored as {source.simpleString()}, declared {target.simpleString()}, "
                                 "and no conversion is declared")


def load_converted(df: DataFrame, table: str, conversions: Mapping[str, Conversion], quarantine: str) -> DataFrame:
    """``df`` as ledger table ``table``, without the rows that do not convert.

    Those are appended to the Parquet table ``quarantine`` as they came, with ``rejected``:
    the names of the columns that did not convert and their original values as text. A NULL
    converts to NULL. The source is read once.
    """
    check_columns(df, table, conversions)
    declared = {field.name: field.dataType for field in TABLE_SCHEMAS[table].fields}
    names = {name.lower(): name for name in df.columns}
    converted = {name: conversion.convert(F.col(names[name.lower()]), declared[name])
                 for name, conversion in conversions.items() if name.lower() in names}
    failures = [F.when(F.col(names[name.lower()]).isNotNull() & value.isNull(),
                       F.struct(F.lit(name).alias("column_name"), F.col(names[name.lower()]).cast("string").alias("value")))
                for name, value in converted.items()]
    no_failures = F.array().cast("array<struct<column_name:string,value:string>>")
    judged = materialize(df.select("*", F.struct(*[value.alias(name) for name, value in converted.items()] or [F.lit(0)])
                                   .alias("__converted"),
                                   (F.filter(F.array(*failures), lambda f: f.isNotNull()) if failures else no_failures)
                                   .alias(REJECTED)), "converted")
    rejected = judged.where(F.size(REJECTED) > 0).drop("__converted")
    rejected.write.mode("append").parquet(quarantine)
    good = judged.where(F.size(REJECTED) == 0)
    return conform(good.select(*[F.col(f"__converted.{name}").alias(name) if name in converted else F.col(names[name.lower()])
                                 for name in declared if name.lower() in names]), table)
