"""Batch readers and writers over files, folders and tables."""
