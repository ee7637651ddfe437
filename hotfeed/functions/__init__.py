"""Column -> Column building blocks: text, sentiment, normalisation, time."""
