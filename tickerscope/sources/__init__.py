"""Readers and writers: table folders, CSV snapshots, landed replies, lake copy."""
