"""Streaming jobs over file sources. Each resumes where it stopped when restarted with the same target folder.

Incidents can be reported years late, so no job sets a watermark and late rows are never dropped.
"""
