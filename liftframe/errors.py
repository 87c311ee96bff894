"""Exceptions raised when validation fails in strict mode."""


class ReadoutError(Exception):
    """The data does not support the requested analysis."""


class DataQualityError(ReadoutError):
    """The input tables violate an assumption of the analysis."""


class UndecidableError(ReadoutError):
    """An experiment is missing an arm, or the sample size is undefined for its baseline rate."""
