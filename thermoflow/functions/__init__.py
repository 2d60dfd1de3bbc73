"""Column expressions shared by the operators: parsing, text and comparisons."""

from thermoflow.functions.parsing import (
    TIMESTAMP_MAX,
    line_fields,
    parsed_id,
    parsed_temperature,
    strict_timestamp,
)
from thermoflow.functions.text import double_text, split_tokens, reading_text
from thermoflow.functions.compare import gt, lt, ge_abs_diff, gt_abs_diff

__all__ = [
    "TIMESTAMP_MAX", "line_fields", "parsed_id", "parsed_temperature",
    "strict_timestamp", "double_text", "split_tokens", "reading_text",
    "gt", "lt", "ge_abs_diff", "gt_abs_diff",
]
