"""Operators for preparing language-model training data, and the jobs that apply them.

Every operator takes and returns DataFrames; numpy works on Arrow batches inside Spark tasks. A
document without an id has no identity to report and takes no part; a null text counts as empty.
"""
