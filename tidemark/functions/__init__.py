"""Column helpers used across operators."""

from tidemark.functions.columns import as_text, business_order, capture_order, changed, is_deleted, money_sum

__all__ = ["as_text", "business_order", "capture_order", "changed", "is_deleted", "money_sum"]
