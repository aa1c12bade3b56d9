"""Build landing files from planned searches and the search API's paginated responses."""
