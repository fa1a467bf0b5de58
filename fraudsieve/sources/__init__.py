"""Readers, writers and stores. Every path is passed as an argument and may be any Hadoop URI."""
