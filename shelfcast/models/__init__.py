"""Supported model types for scoring features, and utilities to load or train them."""
