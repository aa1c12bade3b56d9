"""Data quality tests and audits that detect data loss, duplication and distortion in loads and models."""
