"""Readers and writers for input folders, warehouse tables, JSON files and SQL databases."""
