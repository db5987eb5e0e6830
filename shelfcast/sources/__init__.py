"""Readers and writers for the store, snapshots, CSV files and relational databases."""
