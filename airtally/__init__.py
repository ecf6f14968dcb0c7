"""Spark jobs that ingest, clean, publish and analyse hourly weather and air-quality readings."""

__version__ = "0.1.0"
