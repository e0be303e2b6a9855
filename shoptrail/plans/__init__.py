"""Restartable batch jobs that apply operators to stored tables."""
