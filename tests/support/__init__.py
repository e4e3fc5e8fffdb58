"""Test data, comparison helpers, and naive reference implementations of the export logic."""
