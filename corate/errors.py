"""Failures that a caller can act on."""


class CorateError(Exception):
    """Base class of the errors this library raises on purpose."""


class OptionError(CorateError):
    """A job's options or the session's settings cannot be used."""


class NotPublishedError(CorateError):
    """A job needs a model or table that no earlier job has published."""


class UnknownUserError(CorateError):
    """The model knows nothing about the requested user."""


class CoverageError(CorateError):
    """Some held-out ratings got no prediction, so their error cannot be measured."""


class SampleSizeError(CorateError):
    """The requested sample size is negative or larger than the table."""
