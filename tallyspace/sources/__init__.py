"""Readers and parsers for the raw inputs: text files, labelled-record lines and points."""
