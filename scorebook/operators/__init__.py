"""Generic DataFrame operators with no baseball-specific logic."""
