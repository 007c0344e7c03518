"""Warehouse models as DataFrame functions: staging, marts, analyses, checks."""
