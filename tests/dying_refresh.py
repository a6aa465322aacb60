"""Simulate a refresh crash by killing the JVM after one write task finishes, before job commit.

Run as `python -m tests.dying_refresh <lake dir> <arrival date>`.
"""

import os
import sys
import time
from pathlib import Path


def uncommitted_task_outputs(root: str) -> list[Path]:
    """Return the output paths of completed tasks whose write job has not been committed."""
    return list(Path(root).glob("**/_temporary/0/task_*"))
