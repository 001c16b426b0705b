"""Web archives in the WARC format, with a sorted index for random access to captures."""
