"""DataFrame -> DataFrame building blocks of the catalog jobs."""
