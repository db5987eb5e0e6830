"""Exceptions that callers can handle separately from Spark errors."""


class InputError(ValueError):
    """Raised when an input is unusable, for example because a required column is missing."""


class StoreError(RuntimeError):
    """Raised when the store does not exist or its configuration makes a write unsafe."""
