"""Column expressions shared by the operators and reports."""

from hosiery.functions.measures import expense, profit, revenue, spend_as_coded
from hosiery.functions.text import java_double_text, iso_duration

__all__ = ["revenue", "expense", "profit", "spend_as_coded", "java_double_text", "iso_duration"]
