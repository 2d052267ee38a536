"""Generate worklists, narratives and audit memos from markup anomalies."""
