"""Column expressions shared by the operators. All are built-in Spark SQL expressions."""

from quarry.functions.strings import (
    date_label,
    format_rank_state,
    format_weight,
    java_trim,
    key_slice,
    mask_first,
    pair_key,
    row_label,
    space_words,
    tab_fields,
    whitespace_words,
)

__all__ = [
    "date_label",
    "format_rank_state",
    "format_weight",
    "java_trim",
    "key_slice",
    "mask_first",
    "pair_key",
    "row_label",
    "space_words",
    "tab_fields",
    "whitespace_words",
]
