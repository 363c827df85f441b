"""Column expressions and small per-row helpers the operators share."""
