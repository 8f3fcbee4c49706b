"""Tests for the tierline library."""
