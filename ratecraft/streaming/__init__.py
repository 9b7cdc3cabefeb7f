"""Structured Streaming jobs over deliveries of rating lines.

Each job reads what has arrived since its last run, keeps its progress in a checkpoint
folder, and may be stopped and started again at any time.
"""
