"""Readers that turn raw text lines into typed rows, and writers of text outputs.

Raw inputs arrive as tables of text lines, ``(file_name, line_no, line)`` or
``(line_no, line)``; each reader here is a pure DataFrame transformation, so
Spark pushes its column pruning into the Parquet scan and keeps the parsing in
generated code.
"""
