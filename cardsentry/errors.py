"""Exceptions raised by CardSentry jobs."""


class CardSentryError(Exception):
    """Base class for all CardSentry exceptions."""


class SchemaError(CardSentryError):
    """A declared column is missing from an input or has the wrong type."""


class MissingDataError(CardSentryError):
    """A requested table, month or model is missing or only partially written."""


class IngestionConflictError(CardSentryError):
    """The input conflicts with data already ingested for the same period or delivery."""


class UnknownRoleError(CardSentryError):
    """The mart was queried with an undefined role."""


class ModelMismatchError(CardSentryError):
    """A mart update uses a different model from the one that scored the mart."""


class ReconciliationError(CardSentryError):
    """Row counts or monetary totals do not reconcile between two layers."""


class InsufficientTrainingDataError(CardSentryError):
    """A model cannot be fitted because the training data has no usable rows or only one class."""


class SizeLimitExceededError(CardSentryError):
    """Data expected to be small, such as a list of category levels, exceeds its size limit."""


class StepFailedError(CardSentryError):
    """A refresh step failed and the remaining steps were skipped."""

    def __init__(self, step: str):
        super().__init__(f"refresh stopped at step '{step}'")
        self.step = step
