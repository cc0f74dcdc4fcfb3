"""Column-level helpers and fixed lookups shared by the operators."""
