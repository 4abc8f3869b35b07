"""Exception types that callers can handle individually."""


class TopicloomError(Exception):
    """Base class for errors explicitly raised by this package."""


class InvalidTableError(TopicloomError):
    """A table is missing, lacks a declared column or contains duplicate keys."""


class ModelNotFoundError(TopicloomError):
    """No model is saved under the requested version."""


class TooLittleData(TopicloomError):
    """The input is too small or too uniform to fit the requested model."""


class ConcurrentUpdateError(TopicloomError):
    """Another job published the same table while this one was writing it."""


class ConvergenceError(TopicloomError):
    """Model fitting did not converge to its tolerance within the iteration limit."""
