"""Tests for the library. All sequences, names and malformed lines are synthetic."""
