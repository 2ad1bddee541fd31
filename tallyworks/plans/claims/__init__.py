"""Marketplace claims: loading a manually entered sheet into a keyed table, and reporting on it."""
