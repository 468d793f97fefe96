"""Readers: the stored tables, landed JSON files and external databases."""
