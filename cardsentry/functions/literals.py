"""Lookup tables as literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, from_json, lit, when
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build a constant array of numbers, strings, lists or dicts (as structs).

    Catalyst constant-folds it into a single literal, whereas ``F.array`` needs one expression per element.
    """
    return from_json(lit(json.dumps(list(values))), ArrayType(element_type))


def lookup_by_label(column: str, mapping: Mapping, value_type: str) -> Column:
    """Look up ``column`` in a small constant ``mapping``, returning null if there is no match."""
    cases = [when(col(column) == label, lit(value)) for label, value in mapping.items()]
    return coalesce(*cases, lit(None)).cast(value_type)
