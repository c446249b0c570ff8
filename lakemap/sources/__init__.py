"""Readers for the lake's inputs (tables, folders, object stores) and writers for its outputs."""
