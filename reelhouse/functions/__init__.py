"""Column expressions shared by the catalog jobs."""
