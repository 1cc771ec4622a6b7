"""Operators for preparing text corpora: filtering, near-duplicate detection, decontamination,
extraction, tokenisation and archive formats.

Every operator takes DataFrames and column names and returns a new DataFrame keyed by the id
column, so extra input columns never clash with its results. The optional dependencies of the
package are numpy, pyarrow, xxhash, pyahocorasick, tokenizers and sentencepiece.
"""
