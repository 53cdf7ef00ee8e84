"""Exceptions for user-correctable errors."""


class SetupError(Exception):
    """Raised when the input, output directory or a setting prevents a job from starting."""
