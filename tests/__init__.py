"""Tests for ``provendor``."""
