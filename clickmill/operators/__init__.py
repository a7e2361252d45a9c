"""Skew-resistant DataFrame operators that keep tasks balanced when the data has hot keys."""
