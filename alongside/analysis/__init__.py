"""Reports and data quality checks for positions and encounters, as `DataFrame -> DataFrame` transformations."""
