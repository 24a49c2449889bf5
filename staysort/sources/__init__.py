"""Readers and writers: impression logs, stored rates, score files and ranking-dataset text."""
