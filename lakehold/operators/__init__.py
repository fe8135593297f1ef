"""Reusable DataFrame operators: counts and audits, newest rows, sketches, writers,
classification and file relocation."""
