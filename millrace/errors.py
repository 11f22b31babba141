"""Exceptions and helpers for reporting job failures with readable messages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class JobError(RuntimeError):
    """A fatal job error, which the CLI reports with exit code 1."""


class SourceError(JobError):
    """An input is missing, unreadable or does not match its declared schema."""


class KeyViolation(JobError):
    """A key column contains a null or duplicate value."""


class ModelError(JobError):
    """A model cannot be fitted on the given data, or a saved model is missing."""


_STACK_FRAME = re.compile(r"\s+(at |\.\.\. \d+ more)")


def _strip_stack_frames(error: Exception) -> str:
    lines = (
        line
        for line in str(error).splitlines()
        if line and not _STACK_FRAME.match(line)
    )
    return "\n".join(dict.fromkeys(lines))


@contextmanager
def explained(message: str, kind: type[JobError] = JobError) -> Iterator[None]:
    """Re-raise a Spark or job error as `kind`, prefixing the original error text with `message`."""
    try:
        yield
    except (JobError, PySparkException, Py4JJavaError) as error:
        raise kind(f"{message}: {_strip_stack_frames(error)}") from error


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Add the stage name to any Spark or job error raised inside the block."""
    with explained(f"stage '{name}' failed"):
        yield
