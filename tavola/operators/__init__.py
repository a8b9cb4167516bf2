"""Relational building blocks the jobs share: size-checked broadcast of
lookup tables, top rows per group, skew-safe ranking, grand totals and
list matching."""
