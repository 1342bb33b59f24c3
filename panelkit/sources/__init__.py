"""Readers for the landed feeds (tables, survey responses, zipped CSV
archives) and the versioned table store used as sink."""
