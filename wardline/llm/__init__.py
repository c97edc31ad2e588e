"""Operators for preparing training text: archives, extraction, quality, duplicates, decontamination, licences, tokens."""
