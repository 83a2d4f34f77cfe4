"""Batch jobs that load and maintain a warehouse. All of them are safe to rerun after an interruption."""
