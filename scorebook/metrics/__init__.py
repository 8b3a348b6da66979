"""The metric layer: shared definitions of 24 metrics, metric requests and saved reports."""
