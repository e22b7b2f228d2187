"""Token counting, encoding and decoding with published vocabularies."""
