"""Readers and writers for the lake zones, the warehouse and external databases."""
