"""Structured Streaming forms of the operators.

Per-key state (rolling folds, count windows, jump and rising alerts, running
word counts) lives in ``transformWithStateInPandas`` processors; each
processor sorts a key's rows of a micro-batch by arrival number before
folding, so results do not depend on how the stream is cut into batches.
Jobs whose state is global (the watermark is a maximum over all sensors)
run the batch operators on each micro-batch in ``foreachBatch`` and carry
the global value between batches in a small table keyed by batch id.
"""
