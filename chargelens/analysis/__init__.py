"""Analyses that supplement the scores: audit targeting, baseline sensitivity and release comparison."""
