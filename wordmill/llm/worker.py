"""What a Python worker keeps from one task to the next, such as loaded vocabularies.

This package travels inside each task, so its own global variables begin anew with
every task. The memory here belongs to the worker process.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

Kept = TypeVar("Kept")

_NAME = "wordmill_worker_memory"


def kept(key: Hashable, make: Callable[[], Kept]) -> Kept:
    """The object that ``make`` gave for ``key`` when this worker first asked for it."""
    memory = sys.modules.setdefault(_NAME, ModuleType(_NAME)).__dict__.setdefault("objects", {})
    if key not in memory:
        memory[key] = make()
    return memory[key]
