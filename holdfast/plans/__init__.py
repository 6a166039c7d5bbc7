"""Query patterns shared across operators, all designed to handle skewed keys."""
