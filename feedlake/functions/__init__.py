"""Column expressions: timestamp and odds parsing, probabilities, UTC dates."""
