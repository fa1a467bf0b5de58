"""Scoring transactions and preparing alerts for analysts."""
