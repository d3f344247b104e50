"""Exceptions that callers can handle."""


class CatchmentError(Exception):
    """Base class for all errors raised by this library."""


class BadLineError(CatchmentError):
    """A job in strict mode encountered a malformed line."""


class CentroidError(CatchmentError):
    """A centroid set is empty or malformed."""


class BatchOrderError(CatchmentError):
    """A new batch is older than one that has already been merged."""


class OverlappingPathsError(CatchmentError):
    """A job's input is inside the output folder it would overwrite."""


class SharedFolderError(CatchmentError):
    """A cluster session is not configured with a folder that all executors can access."""
