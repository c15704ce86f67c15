"""Data sources and sinks: tables, file buckets, CSV and the model store."""
