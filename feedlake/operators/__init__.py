"""DataFrame operators: reshaping, de-duplication, rollups, rankings,
distributions, histories, data-quality checks, text and graph analytics."""
