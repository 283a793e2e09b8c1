"""Column expressions (``Column -> Column``) used across the catalogue jobs."""
