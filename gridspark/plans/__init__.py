"""Jobs of (spark, root): read the grid tables under ``root``, run operators, write
results where the job stores them, and return the result as a DataFrame."""
