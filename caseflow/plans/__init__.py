"""Rerunnable, resumable batch jobs that connect operators to stored tables."""
