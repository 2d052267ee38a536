"""The star-schema warehouse: versioned storage, load jobs and maintenance jobs."""
