"""Readers and writers for files, CSV, databases, warehouse tables and scratch space."""
