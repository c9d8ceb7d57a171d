"""Batch jobs that apply the operators to stored tables. Each job is safe to interrupt and restart."""
