"""Column-level helpers: strict text parsing, time and money, stored snippets, JSON checks."""
