"""Custom exceptions raised by jobs."""


class GravamenError(Exception):
    """Base class for all errors that jobs raise explicitly."""


class BadSettings(GravamenError):
    """A configuration setting is missing or invalid."""


class MissingInputError(GravamenError):
    """An input is missing or no records remain to process."""


class MissingColumnsError(GravamenError):
    """An input is missing required columns."""


class GateFailed(GravamenError):
    """Data failed a quality check required for publishing."""


class ConvergenceError(GravamenError):
    """An iterative algorithm did not converge within the iteration limit."""
