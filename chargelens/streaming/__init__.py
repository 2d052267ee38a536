"""Structured Streaming jobs for incoming service lines and downloads.

No job sets a watermark, because corrections arrive weeks late and late rows must not be dropped.
"""
