"""Fault injection helpers that simulate a node failure partway through a job."""

import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.builders import list_data_files


class InjectedFailure(Exception):
    """The job was stopped on purpose."""


@contextmanager
def stopped_at_write(number: int) -> Iterator[None]:
    """Raise :class:`InjectedFailure` in place of the table write at position ``number`` (1-based)."""
    original_save = DataFrameWriter.save
    call_counter = count(1)

    def save_or_fail(*args: object, **options: object) -> None:
        if next(call_counter) == number:
            raise InjectedFailure("stopped on purpose")
        original_save(*args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", save_or_fail)
        yield


def fail_and_rerun(job: Callable[[], object], write: int) -> None:
    """Fail ``job`` at the given write, then rerun it to completion."""
    with pytest.raises(Exception, match="stopped on purpose"), stopped_at_write(write):
        job()
    job()


def leave_uncommitted_copy(table_path: str) -> None:
    """Simulate a killed write by leaving completed task output that the job never committed."""
    for file in list_data_files(table_path):
        staging_dir = Path(
            table_path, "_temporary/0/task_202411071400_0001_m_000000", file.parent.name
        )
        staging_dir.mkdir(parents=True, exist_ok=True)
        shutil.copy(file, staging_dir / f"part-killed-{file.name}")
