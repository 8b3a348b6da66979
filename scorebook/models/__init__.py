"""The eleven warehouse models: staging and intermediate views, and mart tables."""
