"""Readers: stored tables, landing folders and the paged API."""
