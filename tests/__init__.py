"""Tests for the payrel package."""
