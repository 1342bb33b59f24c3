"""Structured Streaming jobs over the landed feeds (see :mod:`panelkit.streaming.jobs`)."""
