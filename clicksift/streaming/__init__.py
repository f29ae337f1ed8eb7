"""Structured Streaming jobs built from the batch operators.

Sources are file folders (or a message topic); every job keeps its
progress in a checkpoint folder, so a restart resumes where it stopped,
and every sink is keyed by the batch id, so a replayed batch rewrites its
own output instead of applying twice.
"""
