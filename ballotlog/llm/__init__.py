"""Preparing training text: tokens, classifiers, duplicate removal, secret scans and packing."""
