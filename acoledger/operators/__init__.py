"""Generic DataFrame operators that take their key columns as arguments."""
