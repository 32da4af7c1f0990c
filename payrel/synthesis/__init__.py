"""Reproducible synthetic data at any scale, with injected failure patterns."""
