"""Readers and writers: input tables, raw dump lines, tuple text, stored graphs and models."""
