"""Tests for the corpus operators. All texts, dialogues, URLs and credentials in them are synthetic."""
