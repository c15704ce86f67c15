"""DataFrame transformations for metadata, file listings, predictions and training runs."""
