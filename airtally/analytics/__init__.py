"""Analytical queries over the readings, implemented as DataFrame transformations."""
