"""Streaming jobs that replay a stored table until all of its rows are processed."""
