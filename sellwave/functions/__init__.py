"""Column helpers: ISO week arithmetic and numeric rules."""
