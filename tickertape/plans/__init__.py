"""Jobs: each reads the landed tables from a folder and composes the operators."""
