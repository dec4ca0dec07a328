"""Test data builders and reference implementations for verifying job output."""
