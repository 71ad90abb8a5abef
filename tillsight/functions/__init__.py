"""Column expressions shared by the jobs: line amounts, per-day rates, cost,
margin, null defaults and currency text. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from tillsight.functions.columns import (
    line_discount,
    line_gross,
    list_margin,
    money_text,
    net_amount,
    per_day,
    total_cost,
)

__all__ = [
    "line_discount",
    "line_gross",
    "list_margin",
    "money_text",
    "net_amount",
    "per_day",
    "total_cost",
]
