"""Tests for the frostlane library."""
