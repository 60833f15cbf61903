"""Structured Streaming jobs over the message topic.

Every job is checkpointed, so a restart resumes where it stopped, and every sink write is
labelled with its micro-batch, so a batch delivered again replaces its own output.
"""
