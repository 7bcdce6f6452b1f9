"""Reusable DataFrame operators: skew-safe prefix sums, keyed table changes,
set operations, sketches, interval expansion and connected components."""
