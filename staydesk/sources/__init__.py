"""Readers for the application tables, the request log and the topic capture."""
