"""Synthetic test data, a pure-Python reference implementation, and result comparison helpers."""
