"""Test helpers: input builders, result comparisons and brute-force reference implementations."""
