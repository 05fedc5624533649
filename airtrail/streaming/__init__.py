"""Structured Streaming jobs over landing folders of reading-line files.

Each job reads new files of a landing folder as a stream and keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped.
Outputs are either Spark's exactly-once file sink or `foreachBatch` writes
that replace the output of their own micro-batch (epoch), so replaying an
epoch after a failure never writes a row twice.
"""
