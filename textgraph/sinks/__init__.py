"""Writers for the text and JSON formats the jobs exchange."""

from textgraph.sinks.text import (format_pair_counts, format_pair_evidence, format_recommendations,
                                  format_scored_lists, format_word_counts, merge_parts, write_cohort_report,
                                  write_lines, write_pair_counts, write_pair_evidence, write_recommendations,
                                  write_runs, write_scored_lists, write_summary, write_word_counts)

__all__ = ["format_pair_counts", "format_pair_evidence", "format_recommendations", "format_scored_lists",
           "format_word_counts", "merge_parts", "write_cohort_report", "write_lines", "write_pair_counts",
           "write_pair_evidence", "write_recommendations", "write_runs", "write_scored_lists", "write_summary",
           "write_word_counts"]
