"""Temporary spill files for task data that does not fit in memory."""

from __future__ import annotations

import os
import tempfile
from typing import BinaryIO


def open_spill_file() -> BinaryIO:
    """Open an anonymous temporary file in one of this executor's Spark local directories.

    The file is private to the task that opens it and is deleted on close. It never passes data
    between tasks, so a task can safely be retried on another executor.
    """
    local_dirs = [
        d for d in os.environ.get("SPARK_LOCAL_DIRS", "").split(",") if os.path.isdir(d)
    ]
    return tempfile.TemporaryFile(
        dir=local_dirs[os.getpid() % len(local_dirs)] if local_dirs else None
    )
