"""Resumable batch jobs that write to a target directory."""
