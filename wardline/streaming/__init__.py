"""Structured Streaming jobs: live bedside indicators and incremental rescoring."""
