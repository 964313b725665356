"""Continuous versions of the checks over a stream of allocation (and line) rows.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into sinks keyed by the micro-batch id, so a batch replayed
after a stop replaces its own output instead of adding to it: restarts neither
lose nor repeat rows.
"""
