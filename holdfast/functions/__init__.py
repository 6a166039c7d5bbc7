"""Column expressions for text, dates, JSON, hashing, metrics and tail probabilities."""
