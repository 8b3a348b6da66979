"""Data tests and audits. Failures are stored and reported as warnings; they never fail a job or drop a row."""
