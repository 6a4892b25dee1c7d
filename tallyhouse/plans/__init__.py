"""Query plans that define the silver and gold tables. Nothing in this package writes a table."""
