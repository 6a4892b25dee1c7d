"""Tallyhouse: load a sales database into bronze, silver and gold tables and report on them."""

__version__ = "0.1.0"
