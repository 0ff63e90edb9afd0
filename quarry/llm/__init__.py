"""Jobs that turn raw documents, pages and vectors into training data.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables ``documents``, ``pages``, ``labels`` and ``embeddings``.
"""
