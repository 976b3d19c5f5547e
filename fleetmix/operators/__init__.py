"""Generic DataFrame operators, parameterized by keys and columns and free of fleet domain logic."""
