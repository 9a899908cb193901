"""General DataFrame operators the catalog jobs are built from."""
