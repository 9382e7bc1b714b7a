"""Domain-agnostic DataFrame operators, parameterized by keys, time columns and measures."""
