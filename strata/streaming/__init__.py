"""Streaming ingest of raw extract lines."""
