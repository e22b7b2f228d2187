"""Read the final settlement's reported values and recompute its risk table."""
