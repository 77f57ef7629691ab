"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Patch ``owner.name`` to raise if its arguments satisfy ``when``, and assert the block fails with that error."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        monkeypatch.setattr(owner, name, inject_failure)
        yield
