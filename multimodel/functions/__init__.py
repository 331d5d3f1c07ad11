"""Column expressions: tokens, name splitting, date parsing and null-safe predicates.

All of them are built from Spark's own functions, so they run inside generated code on the
executors; none calls Python per row.
"""

from multimodel.functions.dates import DOB_LAYOUTS, parse_date
from multimodel.functions.names import split_name
from multimodel.functions.predicates import (array_all, array_any, array_none, field_or_null,
                                             is_true, micros)
from multimodel.functions.text import TOKEN_PATTERN, tokens

__all__ = [
    "DOB_LAYOUTS", "TOKEN_PATTERN", "array_all", "array_any", "array_none", "field_or_null",
    "is_true", "micros", "parse_date", "split_name", "tokens",
]
