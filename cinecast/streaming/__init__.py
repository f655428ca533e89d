"""Structured Streaming jobs over the rating log and the fetched archives.

Each job reads its input table as a file stream, keeps its progress in a checkpoint under the
shared folder, and writes either to an exactly-once file sink or, through ``foreachBatch``, to a
log of batches in which a batch replayed after a restart counts once."""
