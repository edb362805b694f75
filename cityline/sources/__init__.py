"""Readers for the request tables and the paged JSON feed."""
