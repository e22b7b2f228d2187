"""Detection and redaction of passwords, tokens and access keys."""
