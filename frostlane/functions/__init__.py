"""Shared column expressions that provide a single definition of each business term."""
