"""Exception types that callers may want to handle separately."""


class FirmlakeError(Exception):
    """Base class for all expected errors raised by this library."""


class MissingDataError(FirmlakeError, FileNotFoundError):
    """A required table, directory or Bronze batch does not exist."""


class BatchConflictError(FirmlakeError):
    """A write would overwrite or predate data already committed by another run."""


class CorruptArchiveError(FirmlakeError):
    """A strict-mode run found a corrupt archive and ingested nothing."""


class SchemaMismatchError(FirmlakeError):
    """The data being written does not match the target table's schema."""
