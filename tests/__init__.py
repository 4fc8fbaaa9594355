"""Tests for orderloom. All names, addresses and emails are synthetic."""
