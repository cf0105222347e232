"""Exceptions that abort a job. A job that raises one of these leaves no visible changes."""


class CartmillError(Exception):
    """Base class for all errors explicitly raised by the library."""


class SchemaMismatchError(CartmillError):
    """Input files are missing a column declared in the schema."""


class IntegrityError(CartmillError):
    """Rows violate a constraint in a way that quarantining them cannot resolve."""


class EmptyTable(CartmillError):
    """A table required by the job is empty."""


class StoreExistsError(CartmillError):
    """The target directory for a new store is already in use."""


class CommitConflictError(CartmillError):
    """A concurrent job committed to the same store first. The job is safe to retry."""


class StreamResumeError(CartmillError):
    """A stream cannot resume because its original source or checkpoint is missing."""


class TransferMismatchError(CartmillError):
    """A transfer's output rows do not match its input rows."""


class MissingSettingError(CartmillError):
    """A setting that is optional in local mode but required on a cluster is missing."""
