"""Tests for ``provendor.streaming``."""
