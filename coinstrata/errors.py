"""Exceptions raised by lakehouse jobs."""


class LakeError(RuntimeError):
    """Base class for all errors that jobs raise explicitly."""


class NoDataError(LakeError):
    """A job found no input data where the schedule expects some."""


class VerificationError(LakeError):
    """Rewritten or copied data does not match its source."""


class SchemaError(LakeError):
    """A schema change would alter the meaning of a table's existing rows."""


class QualityError(LakeError):
    """A date's silver rows fail a quality check at a much higher rate than on previous dates."""


class CatalogError(LakeError):
    """A gold table could not be registered or repaired."""


class StageError(LakeError):
    """A stage of the daily run failed, so downstream stages did not start."""


class DeliveryOrderError(LakeError):
    """A stream received ticks so far out of broker order that they were behind its watermark."""
