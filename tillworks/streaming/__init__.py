"""Structured Streaming jobs that process new files as they are added to a table.

Each job processes all available input and then stops, unless `every_seconds` sets a trigger interval.
Output and checkpoints are stored under `output_dir`, so a later run with the same directory resumes
where it left off, even after a crash. The run fails if only the output or only the checkpoint exists.
"""
