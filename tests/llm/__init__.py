"""Tests for the training-data operators. All texts and PII in these tests are synthetic."""
