"""Custom exceptions raised by the library."""


class UnusableDataError(ValueError):
    """Raised when a model cannot be fit on the input, for example because a class is missing."""
