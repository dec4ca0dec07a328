"""Readers for the shop's tables and incoming files, and writers for publishing results."""
