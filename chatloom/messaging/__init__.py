"""The message send path: frame ingestion, socket connections and delivery."""
