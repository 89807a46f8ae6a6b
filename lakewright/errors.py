"""Exceptions for failures that a scheduler should not retry automatically."""


class LakeError(Exception):
    """Base class for non-retryable errors: the job would abort again on the same input."""


class RejectedInputError(LakeError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class TableMismatchError(LakeError):
    """Raised when an existing target does not match what the job would write."""


class IntegrityCheckError(LakeError):
    """Raised when a reconciliation or integrity check on written tables fails."""


class ConvergenceError(LakeError):
    """Raised when a job reaches its iteration limit without converging."""
