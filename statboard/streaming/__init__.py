"""Structured Streaming versions of the jobs.

Every job reads new stat-line (or award, or revision) files from a source
folder, keeps its progress and state in a checkpoint folder, and writes its
result so that a stopped job restarted on the same checkpoint resumes where
it stopped: no row is lost or counted twice, and a replayed micro-batch has
no further effect.
"""
