"""Reusable column expressions: cell typing, money text and rule-rate parsing."""
