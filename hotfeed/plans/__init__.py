"""Query plans over the feed's tables; each takes (spark, folder) and returns a DataFrame."""
