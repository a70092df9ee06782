"""Inputs, tables on shared storage, landing tables and publishing."""
