"""Operators that prepare text corpora for training language models.

Each module holds one operator: language identification, page text extraction,
quality scoring, source mixing, nearest neighbours, repeated-line removal,
near-duplicate detection, quality rules, subword encoding and toxicity.
``queries`` applies them to the tables of a folder. Nothing outside this
package imports it.
"""
