"""Statistical models fitted on the readings."""
