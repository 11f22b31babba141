"""Compressor telemetry: seven-day rolling features and separate failure models for running and stopped motors."""
