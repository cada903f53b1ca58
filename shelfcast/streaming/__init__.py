"""Structured Streaming jobs over landing folders of sales lines and stock
files.  Sinks are written per micro-batch under the batch id, so a batch
replayed after a restart overwrites its own output instead of doubling it,
and the checkpoint makes each input file count once."""
