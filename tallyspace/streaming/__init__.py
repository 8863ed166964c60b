"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads a folder that receives new files as data arrives, keeps its
progress and state in a checkpoint folder, and writes to a stored table with
exactly-once results: a batch re-run after a failure overwrites its own output.
``trigger_available_now`` processes what has landed and stops, so a scheduler
can run the job repeatedly; a stopped job resumes from its checkpoint.
"""
