"""Errors that an operator can act on. The CLI reports them without a traceback."""


class JobError(Exception):
    """A job cannot run with the given input or configuration."""


class MissingColumnError(JobError):
    """A source is missing a column declared in its schema."""


class MissingTableError(JobError):
    """A required table or receipt has not been published."""


class ConfigurationError(JobError):
    """A required setting is missing or invalid."""


class ConcurrentWriteError(JobError):
    """Two jobs tried to publish to the same directory concurrently. The later commit was rejected."""
