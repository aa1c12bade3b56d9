"""Exceptions that jobs raise explicitly."""


class JobFailed(Exception):
    """A job could not finish; its unpublished output is not visible to readers."""


class CheckFailed(JobFailed):
    """Written data failed a key or row-count check and was not published."""


class NotPublished(JobFailed):
    """A table or view was read before any job had published it."""


class JobInterrupted(BaseException):
    """A run received a stop request. Like ``KeyboardInterrupt``, this does not count as a step failure."""
