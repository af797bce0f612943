"""Skew-tolerant query plan building blocks shared by the operators."""
