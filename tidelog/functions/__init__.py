"""Column-level functions: JSON record codec and reject reasons."""
