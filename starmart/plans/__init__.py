"""The ratings warehouse: star schema, quality checks, gold datasets and jobs."""
