"""Domain-agnostic DataFrame operators. All return exact results and handle heavily skewed keys."""
