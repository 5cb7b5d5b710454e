"""Column expressions shared by the jobs (decoding, calendar buckets, formatting, tokens)."""
