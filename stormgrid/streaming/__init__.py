"""Structured Streaming jobs that process a table's files as they arrive.

By default a job processes the available files and stops. Rerunning it on the same warehouse
resumes from its checkpoint. With ``every`` set to a trigger interval such as ``"1 minute"``, it
keeps running. No job uses a watermark, because late rows must never be dropped.
"""
