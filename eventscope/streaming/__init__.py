"""The jobs on Structured Streaming.

Every stream reads files as they appear, keeps its progress in a checkpoint, and writes to sinks
that make a restart neither lose nor repeat output. When an input ends, or pauses, what a stream still
holds back is worked out from its saved state (``closing``), and files that arrive later carry on from there.
"""
