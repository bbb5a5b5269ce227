"""Quarterly stress trends of scored, topic-tagged company call passages, on Spark."""
