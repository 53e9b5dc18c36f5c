"""Column functions: exact decimal arithmetic, keys and labels."""
