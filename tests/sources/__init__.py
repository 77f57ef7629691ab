"""Tests for ``provendor.sources``."""
