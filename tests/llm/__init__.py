"""Tests for the corpus operators. All texts, vectors and pages are synthetic."""
