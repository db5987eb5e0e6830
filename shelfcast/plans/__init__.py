"""Batch jobs that read inputs, validate them and write to the store or an export."""
