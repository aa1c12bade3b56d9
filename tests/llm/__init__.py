"""Tests for the corpus operators. All texts, conversations and addresses are synthetic."""
