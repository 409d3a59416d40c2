"""Errors raised by the library."""


class InputError(ValueError):
    """Raised when a source, table or setting is invalid."""
