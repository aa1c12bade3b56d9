"""Data sources: explicit schemas, Parquet datasets, JSON documents and the landing folder."""
