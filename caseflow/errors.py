"""User-facing exceptions for fixable problems, raised before any expensive work starts."""


class CaseflowError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class InvalidSettingError(CaseflowError, ValueError):
    """A parameter has an invalid value."""


class MissingInputError(CaseflowError):
    """An input file or the stored output of an upstream job does not exist."""


class MissingColumnsError(CaseflowError):
    """An input is missing required columns."""


class MissingModelsError(MissingInputError):
    """Scoring was requested, but no models have been trained and saved."""
