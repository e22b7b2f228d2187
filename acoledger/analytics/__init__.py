"""Reports and models built on the ledger."""
