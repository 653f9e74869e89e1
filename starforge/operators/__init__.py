"""Domain-neutral DataFrame operators: conforming, keys and constraint checks."""
