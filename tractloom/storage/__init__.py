"""Storage utilities for the shared scratch folder and for tables that persist across runs."""
