"""Sinks: the topic, raw text files, the console and the serving table."""
