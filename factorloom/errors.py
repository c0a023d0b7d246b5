"""Exceptions raised when a job aborts without publishing its result."""


class RefusedError(RuntimeError):
    """A job stopped on purpose and left the stored data as it was."""


class EmptyResultError(RefusedError):
    """A job produced no usable data to write."""


class NoSignalError(EmptyResultError):
    """The inputs were valid, but no row of the audited sample is eligible as a signal."""


class QualityGateError(RefusedError):
    """A result failed a data quality check."""


class SnapshotError(RefusedError):
    """A serving snapshot is missing or inconsistent."""
