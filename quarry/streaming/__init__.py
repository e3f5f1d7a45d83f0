"""Structured Streaming versions of the incremental jobs.

Each job reads raw line files as they land in a folder, keeps its progress
and operator state in a checkpoint folder, and writes to a sink that tolerates
a micro-batch being replayed after a failure. Restarting with the same
checkpoint folder resumes where the last committed micro-batch ended.
"""
