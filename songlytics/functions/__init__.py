"""Column-level building blocks: parsing, text cleaning and formatting."""

from songlytics.functions.formatting import (plain_decimal_sql, shortest_scientific_sql,
                                             with_formatted_columns)
from songlytics.functions.parsing import (field, field_count, float_or_zero, int_or_zero,
                                          is_blank, parsed_float, parsed_int, split_fields,
                                          with_fields, zero_if_invalid)
from songlytics.functions.text import (STOP_WORDS, contains_text, normalize_text,
                                       sanitize_label, title_word_rows, title_words)

__all__ = [
    "STOP_WORDS", "contains_text", "field", "field_count", "float_or_zero", "int_or_zero",
    "is_blank", "normalize_text", "parsed_float", "parsed_int", "plain_decimal_sql",
    "sanitize_label", "shortest_scientific_sql", "split_fields", "title_word_rows", "title_words",
    "with_fields", "with_formatted_columns", "zero_if_invalid",
]
