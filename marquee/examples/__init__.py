"""Usage examples for the library."""
