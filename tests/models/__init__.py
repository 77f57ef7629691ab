"""Tests for ``provendor.models``."""
