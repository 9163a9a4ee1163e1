"""Custom exceptions raised by the library."""


class FlowloomError(Exception):
    """Base class for all flowloom exceptions."""


class InputError(FlowloomError, ValueError):
    """Raised when a dataset cannot be built from the input, e.g. too few files, a missing column or no training rows."""


class StorageError(FlowloomError):
    """Raised when a stored output is missing, incomplete or inconsistent."""
