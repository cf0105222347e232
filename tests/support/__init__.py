"""Helpers for building small shop datasets and comparing results."""
