"""Reusable relational operators: top-1 per key, email identity matching, validation."""
