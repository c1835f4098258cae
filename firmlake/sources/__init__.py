"""Sources and sinks: landing directories, ZIP archives, delimited text, tables and the catalog."""
