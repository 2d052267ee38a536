"""Shared storage utilities: scratch tables and atomic publishing."""
