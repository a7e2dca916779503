"""Data quality checks and cleaning for the delivered files, the stored history and the live feed."""
