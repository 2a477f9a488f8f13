"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames and column names; ``queries``
applies them to a corpus folder (``documents``, ``labels``, ``benchmark``,
``embeddings``) with production settings.  Python code runs inside Spark tasks on
Arrow batches; no corpus data passes through the driver except bounded training
samples and tables whose size is a stated parameter.
"""
