"""Structured Streaming versions of the incremental jobs.

Each job reads its raw table as a stream of files (any batch size), keeps its state in Spark's
state store under a checkpoint in the shared work folder, and writes results through
``foreachBatch`` into a batch changelog (see ``changelog``). A restart resumes from the recorded
source offsets and state, and a replayed batch rewrites exactly its own folder, so no line is
lost or counted twice.
"""
