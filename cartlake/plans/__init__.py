"""Skew-resistant query patterns that are independent of the shop's domain model."""
