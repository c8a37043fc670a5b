"""Column-level helpers (scalar functions)."""
