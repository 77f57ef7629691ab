"""Helpers shared by the tests."""

import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.rows")
