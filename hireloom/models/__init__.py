"""Star schema models, defined as DataFrame transformations or SQL views."""
