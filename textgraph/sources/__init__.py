"""Readers and parsers: Parquet tables, text files, adjacency lists, pair evidence,
pair counts, scored lists and run records.

Each ``read_*`` function loads files with a declared schema; each ``parse_*`` function
turns a DataFrame of raw lines into typed rows, so parsing can be checked without files.
"""

from textgraph.sources.tables import TABLE_SCHEMAS, load_table
from textgraph.sources.text import read_text
from textgraph.sources.adjacency import parse_adjacency, parse_adjacency_text_ids, read_adjacency
from textgraph.sources.pairs import (parse_pair_counts, parse_pair_evidence, parse_scored_lists,
                                     read_lines, read_pair_counts, read_pair_evidence, read_scored_lists)
from textgraph.sources.runs import RUN_RECORD_SCHEMA, read_runs

__all__ = [
    "TABLE_SCHEMAS", "load_table", "read_text", "parse_adjacency", "parse_adjacency_text_ids",
    "read_adjacency", "parse_pair_counts", "parse_pair_evidence", "parse_scored_lists", "read_lines",
    "read_pair_counts", "read_pair_evidence", "read_scored_lists", "RUN_RECORD_SCHEMA", "read_runs",
]
