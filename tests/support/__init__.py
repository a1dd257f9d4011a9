"""Shared test utilities: assertion helpers, handwritten tables and brute-force reference models."""
