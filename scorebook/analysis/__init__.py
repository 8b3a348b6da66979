"""Batting, pitching, payroll and team analyses that read directly from the source tables."""
