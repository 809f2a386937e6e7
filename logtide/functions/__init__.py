"""Column-level building blocks: JSON record codec and time helpers."""
