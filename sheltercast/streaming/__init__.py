"""Incremental versions of the build for extracts that arrive as files over time.

Each stream reads extract files from a folder as they land, keeps its progress
in a checkpoint under the shared checkpoint folder, and writes to a sink whose
final content equals the batch stage over all files: rerunning after a stop
neither loses nor repeats rows.
"""
