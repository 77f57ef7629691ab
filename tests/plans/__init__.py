"""Tests for ``provendor.plans``."""
