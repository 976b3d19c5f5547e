"""Fault injection: crash a job at a chosen step to test recovery on restart."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise `SimulatedCrash` just before, or just `after`, call number `call` to `owner.name`."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(name)

    with patch.object(owner, name, crashing_wrapper):
        yield
