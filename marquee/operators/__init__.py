"""Domain-agnostic DataFrame operators. All are skew-safe: none sends every row of a hot key to a single task."""
