"""Decode staged fields written as Python literals (single quotes, True/False/None, escapes such
as ``\\xa0``) back into typed nested values.

This is the one place the library runs Python per value: ``from_json`` cannot read Python
literal syntax. The Arrow-batched pandas UDF only rewrites literal text to JSON text; Spark's
``from_json`` then builds the typed value on the JVM side.
"""

from __future__ import annotations

import ast
import json
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Ship this module's functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_json(text):
    if text is None:
        return None
    try:
        return json.dumps(ast.literal_eval(text))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


@F.pandas_udf(StringType())
def literal_to_json(texts: pd.Series) -> pd.Series:
    """Python-literal text to JSON text; text that is not a literal gives null."""
    return texts.map(_to_json)


def decode_literal(col, schema: str) -> Column:
    """Typed value of a Python-literal text column under ``schema`` (a Spark DDL type)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(literal_to_json(c), schema)
