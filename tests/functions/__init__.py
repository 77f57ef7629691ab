"""Tests for ``provendor.functions``."""
