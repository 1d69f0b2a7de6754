"""Streaming tables kept current from landed feed files, the late-row quarantine and the
batch-by-batch merge of daily activity."""
