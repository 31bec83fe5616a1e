"""Exceptions for job failures that the user can resolve."""


class TrialmillError(Exception):
    """Base class for errors that the CLI prints without a traceback."""


class MissingInputError(TrialmillError):
    """An input does not exist or is incomplete."""


class InvalidInputError(TrialmillError):
    """An input exists but does not match the expected schema or format."""


class OutputConflictError(TrialmillError):
    """A write would overwrite data that the job did not produce."""


class ConcurrentWriteError(TrialmillError):
    """Another job committed to the same table first. No changes were applied; retry the job."""


class EmptyCollectionError(TrialmillError):
    """No studies were collected, so publishing would replace existing data with an empty table."""
