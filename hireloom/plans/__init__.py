"""Multi-step pipelines: the star schema build and the end-to-end warehouse refresh."""
