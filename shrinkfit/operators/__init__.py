"""Domain-agnostic DataFrame operators. Column names, factors and limits are passed as arguments."""
