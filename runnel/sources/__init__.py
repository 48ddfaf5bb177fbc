"""Sources: tables, text lines, literal collections, sequences, message logs, counters."""
