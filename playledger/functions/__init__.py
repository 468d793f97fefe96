"""Column-level functions: time parts, type conformance and surrogate keys."""
