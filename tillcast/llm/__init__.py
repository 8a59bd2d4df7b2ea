"""Operations that prepare text corpora for training language models.

Each module holds one operation with its own general interface; ``jobs`` applies them to the
tables of a corpus folder (``documents``, ``pages``, ``benchmark``, ``labels``, ``embeddings``).
"""
