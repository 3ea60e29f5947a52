"""Sources and sinks: tables, manifest files, blob stores, SequenceFiles and file systems."""
