"""Readers for raw tables and lookups, and writers for results."""
