"""Column expressions: null-keeping arithmetic, agro-meteorological formulas, keyed randomness, advisory tags."""
