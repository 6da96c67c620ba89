"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built only from built-in
functions, so it stays inside whole-stage code generation.
"""

from salesight.functions.calendar import books_close_at, month_label, month_start
from salesight.functions.coords import decimal_text, decimal_text_is_valid
from salesight.functions.json_fields import first_element, flatten_columns, is_json_array, is_json_object
from salesight.functions.money import clean_price, money_sum, price_cents, sale_cents, sale_value, to_money

__all__ = [
    "books_close_at",
    "clean_price",
    "decimal_text",
    "decimal_text_is_valid",
    "first_element",
    "flatten_columns",
    "is_json_array",
    "is_json_object",
    "money_sum",
    "month_label",
    "month_start",
    "price_cents",
    "sale_cents",
    "sale_value",
    "to_money",
]
