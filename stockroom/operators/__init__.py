"""Reusable DataFrame operators: ids, de-duplication, prefix sums, lookups,
set-based changes, integrity checks and graph labelling."""
