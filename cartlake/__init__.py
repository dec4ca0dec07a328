"""Spark jobs for an online shop: ingestion, reporting, recommendations, maintenance and streaming state."""
