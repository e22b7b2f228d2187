"""Finding and redacting personal data, with built-in functions only."""
