"""Tests for ``provendor.operators``."""
