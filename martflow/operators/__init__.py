"""Warehouse operators: pure DataFrame -> DataFrame functions."""
