"""Exceptions raised for expected job failures."""


class FlatworthError(Exception):
    """Base class that lets callers distinguish expected failures from crashes."""


class ConfigurationError(FlatworthError):
    """An argument, environment variable or Spark setting is missing or invalid."""


class EmptyInput(FlatworthError):
    """A job's required input has no rows."""


class MissingColumnError(FlatworthError):
    """A referenced column or feature does not exist."""


class UnknownCategoryError(FlatworthError):
    """Strict encoding encountered a category that is null or missing from the dictionary."""


class ModelFitError(FlatworthError):
    """A model has no unique solution, or its solver did not converge."""


class NotSaved(FlatworthError):
    """A model or table was never saved, or its only save did not complete."""


class WriteFailedError(FlatworthError):
    """A write was aborted, leaving the target unchanged."""
