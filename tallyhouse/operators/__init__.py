"""Reusable DataFrame transformations that stay parallel under heavy key skew."""
