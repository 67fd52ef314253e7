"""Readers and writers: flow logs, text corpora, graph text formats and tab-separated sinks."""
