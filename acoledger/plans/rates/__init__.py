"""Allocate an ACO's benchmark to its member-months."""
