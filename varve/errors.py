"""Application errors raised by jobs, as opposed to Spark or storage failures."""


class VarveError(Exception):
    """Base class for errors raised when a job rejects its input."""


class InvalidDay(VarveError, ValueError):
    """A value is not a valid date in yyyy-MM-dd format."""


class InvalidEntityDefinition(VarveError, ValueError):
    """An entity definition failed validation."""


class UnknownEntity(VarveError, LookupError):
    """No entity is registered under the given name."""


class RejectedFile(VarveError):
    """A landed file does not match its entity definition."""


class UnusablePath(VarveError):
    """An input path does not exist, or an output path already exists."""


class MissingLoad(VarveError):
    """No load exists for the requested date."""


class OutOfOrderLoad(VarveError):
    """A load was submitted after a later date had already been applied."""


class FailedChecks(VarveError):
    """A load or change history failed required data quality checks."""


class UnknownVersion(VarveError, LookupError):
    """No committed version has the given number."""


class CommitConflict(VarveError):
    """A concurrent writer committed the version first."""
