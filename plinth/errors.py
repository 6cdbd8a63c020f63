"""Exceptions that callers can handle. The CLI reports them as an error message with exit code 2."""


class PlinthError(Exception):
    """Base class for all Plinth exceptions."""


class MissingDataError(PlinthError):
    """A required table, report or model is missing or empty."""


class SettingsError(PlinthError):
    """A parameter or settings table is invalid."""


class ConflictError(PlinthError):
    """A write conflicts with existing data."""
