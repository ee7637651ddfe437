"""DataFrame -> DataFrame operators: decode, enrich, upsert, ordered series."""
