"""Readers for the landed tables, payload landing, fetching and report bundles."""
