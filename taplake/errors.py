"""Exception types that let a scheduler distinguish between failures."""


class LakeError(RuntimeError):
    """A job aborted because its data is in an invalid state."""


class ExtractionFailedError(LakeError):
    """At least one feed was not fully extracted for a date."""


class IncompleteTableError(LakeError):
    """A required table is missing, partially written or inconsistent across storage roots."""


class CountMismatchError(LakeError):
    """Row counts differ between two datasets that must match."""
